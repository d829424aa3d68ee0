SELECT folder_machine_type AS machine_type, file_role, min_file_size, count(*) AS n_files,
       count(*) FILTER (size_bytes <= min_file_size) AS n_failing,
       count(DISTINCT run_name) FILTER (size_bytes <= min_file_size) AS n_runs_failing
FROM (SELECT *, unnest([1e6, 1e7, 1e8, 5e8, 1e9]::BIGINT[]) AS min_file_size
      FROM {{_catalog}} WHERE error_code IS NULL)
GROUP BY 1, 2, 3
