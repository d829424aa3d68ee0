WITH known AS {{_current_codes}}, with_names AS (SELECT * FROM run_registrations)
SELECT registration_id, run_date, folder_instrument AS instrument, folder_run_number AS run_number,
       folder_flowcell_id AS flowcell_id, folder_machine_type AS machine_type,
       run_error AS error_code
FROM {{_run_fields}}
