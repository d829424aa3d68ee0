WITH known AS {{_current_codes}}, with_paths AS (SELECT * FROM {{_store}} WHERE is_fastq)
SELECT file_path, run_name, run_dir, if(run_name IS NULL, 'RUN_NOT_FOUND', NULL) AS error_code
FROM {{_run_folders}}
