SELECT * EXCLUDE (agrees) FROM (
    SELECT file_path,
           unnest(['run_number', 'instrument', 'flowcell_id', 'lane', 'read_no']) AS field_name,
           unnest([run_number, instrument, flowcell_id, lane, read_no]) AS header_value,
           unnest([folder_run_number, folder_instrument, folder_flowcell_id, name_lane,
                   file_role[2]]) AS path_value,
           unnest([run_ok, instrument_ok, flowcell_ok, lane_ok, read_ok]) AS agrees
    FROM {{_catalog}} WHERE error_code IS NULL
) WHERE NOT agrees
