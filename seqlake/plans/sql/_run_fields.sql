-- The rows of `with_names`, with the fields of their `run_name`. Needs `known`.
SELECT * EXCLUDE (segments, folder_code, long_date, listed_type),
       if(run_error IS NULL, long_date[1:4] || '-' || long_date[5:6] || '-' || long_date[7:8], NULL)
           AS run_date,
       if(run_error IS NULL, segments[2], NULL) AS folder_instrument,
       if(run_error IS NULL, coalesce(nullif(ltrim(segments[3], '0'), ''), '0'), NULL)
           AS folder_run_number,
       if(run_error IS NULL,
          if(folder_code IN ('A', 'D', 'LH', 'NB', 'SH'), segments[4][2:], segments[4]), NULL)
           AS folder_flowcell_id,
       if(run_error IS NULL, listed_type, NULL) AS folder_machine_type
FROM (
    SELECT *, if(length(segments[1]) = 6, '20', '') || segments[1] AS long_date,
           CASE WHEN length(segments[1]) NOT IN (6, 8) THEN 'RUN_BAD_DATE'
                WHEN len(segments) < 2 THEN 'RUN_TOO_FEW_PARTS'
                WHEN listed_type IS NULL THEN 'RUN_BAD_INSTRUMENT'
                WHEN len(segments) < 3 THEN 'RUN_TOO_FEW_PARTS'
                WHEN NOT regexp_full_match(segments[3], '[0-9]+') THEN 'RUN_BAD_NUMBER'
                WHEN len(segments) < 4 THEN 'RUN_TOO_FEW_PARTS'
                WHEN len(segments) > 4 THEN 'RUN_EXTRA_PARTS' END AS run_error
    FROM (SELECT *, string_split(coalesce(run_name, ''), '_') AS segments,
                 regexp_replace(segments[2], '[0-9]', '', 'g') AS folder_code
          FROM with_names)
    LEFT JOIN known AS types(folder_code, listed_type) USING (folder_code)
)
