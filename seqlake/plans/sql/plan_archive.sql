WITH lanes AS (
    SELECT request_id, sample_sheet, lpad(lane, greatest(3, length(lane))::INT, '0') AS padded,
           rtrim(dest_dir, '/') || '/' || run_name || '_L' || padded AS archive_dir
    FROM archive_requests JOIN {{validate_read_sets}} USING (request_id)
    JOIN {{_described_store}} ON file_path = forward_reads
    WHERE status = 'ready'
)
SELECT request_id, ordinal, file_path AS source_path, archive_dir,
       if(contains(name, '_L'), name, replace(name, '_S0_', '_S0_L' || padded || '_')) AS dest_name
FROM lanes JOIN (SELECT *, string_split(file_path, '/')[-1] AS name FROM {{expand_read_sets}})
    USING (request_id)
UNION ALL
SELECT request_id, 4, sample_sheet, archive_dir, string_split(sample_sheet, '/')[-1] FROM lanes
