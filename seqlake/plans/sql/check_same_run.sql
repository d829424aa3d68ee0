WITH headers AS {{parse_headers}}
SELECT request_id, ordinal, own.header_label, r1.header_label AS r1_label,
       own.instrument = r1.instrument AND own.run_number = r1.run_number
           AND own.flowcell_id = r1.flowcell_id AS same_run
FROM {{expand_read_sets}} AS member
JOIN archive_requests USING (request_id)
JOIN headers AS own ON own.file_path = member.file_path
JOIN headers AS r1 ON r1.file_path = forward_reads
WHERE ordinal > 0 AND own.header_label IS NOT NULL
