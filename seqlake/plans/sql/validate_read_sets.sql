WITH members AS MATERIALIZED {{_members}},
failures(request_id, gate, code, kind) AS (
    SELECT request_id, if(ordinal = 0, 10, 40 + ordinal), error_code, 'hard'
    FROM members WHERE error_code IS NOT NULL
    UNION SELECT request_id, if(ordinal = 0, 20, 50), 'SHORT_HEADER', 'hard'
    FROM members WHERE lane IS NULL
    UNION SELECT request_id, 30, 'NOT_R1', 'hard' FROM members GROUP BY ALL HAVING count(*) = 1
    UNION SELECT request_id, 60, 'PATH_HEADER_MISMATCH', 'soft' FROM members WHERE NOT all_ok
    UNION SELECT request_id, 70, 'FILE_TOO_SMALL', 'soft'
    FROM {{check_file_sizes}} WHERE NOT size_ok
    UNION SELECT request_id, 80, 'NO_INDEX_FIELD', 'hard' FROM members WHERE index_reads IS NULL
    UNION SELECT request_id, 85, 'NO_BARCODE', 'note' FROM members WHERE length(index_reads) < 3
    UNION SELECT request_id, 90, 'MIXED_RUNS', 'soft' FROM {{check_same_run}} WHERE NOT same_run
    UNION SELECT request_id, 100, 'MISSING_SAMPLE_SHEET', 'hard'
    FROM {{check_sample_sheets}} WHERE NOT sheet_ok
    UNION SELECT request_id, 110, 'UNPAIRABLE', 'hard'
    FROM members JOIN archive_requests USING (request_id)
    WHERE ordinal > 0 AND file_path = forward_reads
), judged AS (
    SELECT request_id, gate, code,
           min(gate) FILTER (kind = 'hard' OR kind = 'soft' AND allow_check_failures IS NOT TRUE)
               OVER (PARTITION BY request_id) AS last_gate
    FROM archive_requests LEFT JOIN failures USING (request_id)
)
SELECT request_id, if(min(last_gate) IS NULL, 'ready', 'rejected') AS status,
       min(code) FILTER (gate = last_gate) AS error_code,
       coalesce(string_agg(code, ',' ORDER BY gate) FILTER (last_gate IS NULL OR gate < last_gate),
                '') AS warnings
FROM judged GROUP BY request_id
