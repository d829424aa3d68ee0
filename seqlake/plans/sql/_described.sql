-- The rows of `opened`, with all catalog columns and the path checks. Needs `known`.
WITH with_lines AS (SELECT * FROM opened),
with_paths AS {{_header_fields}},
with_names AS {{_run_folders}},
named AS (
    SELECT *, regexp_replace(instrument, '[0-9]', '', 'g') AS instrument_code,
           regexp_extract(string_split(file_path, '/')[-1],
                          '(?s)^Undetermined_S0_(?:L00([1-8])_)?([RI][12])_001.fastq.gz',
                          ['lane', 'role']) AS in_name,
           nullif(in_name['role'], '') AS file_role,
           if(file_role IS NULL, NULL, coalesce(nullif(in_name['lane'], ''), lane)) AS name_lane,
           CASE WHEN file_role IS NULL THEN 'BAD_FILE_NAME'
                WHEN name_lane IS NULL THEN 'SHORT_HEADER' END AS name_error
    FROM {{_run_fields}}
)
SELECT *,
       CASE WHEN unreadable THEN 'UNREADABLE_FILE'
            WHEN first_line IS NULL THEN 'EMPTY_FILE'
            WHEN header_error IS NOT NULL THEN header_error
            WHEN run_name IS NULL THEN 'RUN_NOT_FOUND'
            ELSE coalesce(run_error, name_error) END AS error_code,
       (run_number = folder_run_number) IS TRUE AS run_ok,
       (instrument = folder_instrument) IS TRUE AS instrument_ok,
       (flowcell_id = folder_flowcell_id) IS TRUE AS flowcell_ok,
       (lane = name_lane) IS TRUE AS lane_ok,
       (read_no = file_role[2]) IS TRUE AS read_ok,
       run_ok AND instrument_ok AND flowcell_ok AND lane_ok AND read_ok AS all_ok
FROM named LEFT JOIN known USING (instrument_code)
