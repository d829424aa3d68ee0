WITH links AS MATERIALIZED (
    SELECT concat_ws('_', instrument, run_number, flowcell_id) AS a,
           concat_ws('_', folder_instrument, folder_run_number, folder_flowcell_id) AS b
    FROM {{_misfiled}}
), members AS {{_components}}
SELECT node AS run_label, component AS group_label,
       count(*) OVER (PARTITION BY component) AS n_runs, n_misfiled
FROM members
JOIN (SELECT component, count(*) AS n_misfiled FROM links JOIN members ON node = a GROUP BY ALL)
    USING (component)
