WITH named AS (
    SELECT flowcell_id,
           list_filter(list_transform(string_split(file_path, '/'), lambda c: string_split(c, '_')),
                       lambda s: len(s) = 4 AND regexp_full_match(s[1], '[0-9]+')
                                 AND regexp_full_match(s[3], '[0-9]+'))[1] AS segments
    FROM {{_store}} LEFT JOIN {{parse_headers}} USING (file_path) WHERE is_fastq
)
SELECT instrument_code, bool_or(machine_type IS NOT NULL) AS is_known,
       count(DISTINCT segments[2]) AS n_instruments, count(DISTINCT segments) AS n_runs,
       count(*) AS n_files, count(*) FILTER (flowcell_id = segments[4]) AS n_whole,
       count(*) FILTER (flowcell_id = segments[4][2:]) AS n_prefixed
FROM (SELECT *, regexp_replace(segments[2], '[0-9]', '', 'g') AS instrument_code FROM named)
LEFT JOIN {{_current_codes}} USING (instrument_code)
WHERE segments IS NOT NULL GROUP BY instrument_code
