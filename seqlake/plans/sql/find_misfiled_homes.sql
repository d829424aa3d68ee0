SELECT stray.file_path, stray.header_label, count(DISTINCT home.run_dir) AS n_homes,
       min(home.run_dir) AS home_dir
FROM {{_misfiled}} AS stray LEFT JOIN {{_catalog}} AS home
    ON home.folder_instrument = stray.instrument AND home.folder_run_number = stray.run_number
   AND home.folder_flowcell_id = stray.flowcell_id
GROUP BY ALL
