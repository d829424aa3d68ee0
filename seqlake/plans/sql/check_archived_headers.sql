WITH known AS {{_current_codes}},
with_names AS (
    SELECT *, left(folder_name, -5) AS run_name, right(folder, 3)::INT::VARCHAR AS folder_lane
    FROM (SELECT * FROM {{_store}} WHERE is_fastq AND in_archive)
    LEFT JOIN {{parse_headers}} USING (file_path)
)
SELECT file_path, run_name,
       CASE WHEN run_error IS NOT NULL THEN 'bad_name' WHEN header_label IS NULL THEN 'no_header'
            WHEN differing = '' THEN 'ok' ELSE 'mismatch' END AS status,
       if(status IN ('ok', 'mismatch'), differing, NULL) AS mismatched
FROM (SELECT *, concat_ws(',', if(instrument = folder_instrument, NULL, 'instrument'),
                          if(run_number = folder_run_number, NULL, 'run_number'),
                          if(flowcell_id = folder_flowcell_id, NULL, 'flowcell_id'),
                          if(lane = folder_lane, NULL, 'lane')) AS differing
      FROM {{_run_fields}})
