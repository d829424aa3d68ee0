SELECT flowcell_id, instrument, run_number, count(*) AS n_files, min(file_path) AS first_path,
       count(*) OVER (PARTITION BY flowcell_id) AS n_runs
FROM {{parse_headers}}
WHERE header_label IS NOT NULL AND index_reads IS NOT NULL AND flowcell_id <> ''
GROUP BY flowcell_id, instrument, run_number
QUALIFY n_runs > 1
