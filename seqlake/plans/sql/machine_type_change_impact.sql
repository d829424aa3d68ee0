WITH previous AS (
    WITH revisions_back AS (SELECT 1 AS n), known AS {{_known_codes}}, opened AS {{_opened_store}}
    SELECT * FROM {{_described}}
)
SELECT file_path, previous.run_name AS old_run_name, latest.run_name AS new_run_name,
       previous.machine_type AS old_machine_type, latest.machine_type AS new_machine_type,
       previous.error_code AS old_error_code, latest.error_code AS new_error_code
FROM previous JOIN {{_catalog}} AS latest USING (file_path)
WHERE old_run_name IS DISTINCT FROM new_run_name
   OR old_machine_type IS DISTINCT FROM new_machine_type
   OR old_error_code IS DISTINCT FROM new_error_code
