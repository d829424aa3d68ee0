SELECT file_path, size_bytes, instrument, run_number, flowcell_id, lane, read_no, is_filtered,
       control_number, index_reads, header_label, machine_type, run_name, run_date,
       folder_instrument, folder_run_number, folder_flowcell_id, folder_machine_type, name_lane,
       file_role, error_code
FROM {{_catalog}}
