SELECT file_path, all_ok, run_ok, instrument_ok, flowcell_ok, lane_ok, read_ok, flowcell_id,
       folder_flowcell_id
FROM {{_catalog}} WHERE error_code IS NULL
