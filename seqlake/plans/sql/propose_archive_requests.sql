WITH drafts AS MATERIALIZED (
    SELECT forward_reads, archive_name, list_has_any(roles, ['I1', 'I2']) AS has_index,
           coalesce((SELECT file_path FROM {{_store}}
                     WHERE is_file AND name ILIKE '%.csv'
                       AND folder = regexp_extract(forward_reads, '(?s)^(.*)/', 1)
                     ORDER BY name <> 'sample_sheet.csv', name LIMIT 1),
                    regexp_replace(forward_reads, '[^/]*$', 'sample_sheet.csv')) AS sample_sheet,
           '/archive/main' AS dest_dir
    FROM {{find_unarchived_lanes}} JOIN {{_read_sets}} USING (forward_reads)
    WHERE n_requests = 0
), verdicts AS (
    WITH archive_requests AS (
        SELECT *, archive_name AS request_id, NULL AS min_file_size, false AS allow_check_failures
        FROM drafts
    )
    SELECT * FROM {{validate_read_sets}}
)
SELECT drafts.*, if(is_taken, 'rejected', status) AS status,
       if(is_taken, 'ARCHIVE_EXISTS', error_code) AS error_code, warnings
FROM drafts JOIN (
    SELECT *, status = 'ready'
              AND '/archive/main/' || request_id IN (SELECT file_path FROM store_files) AS is_taken
    FROM verdicts
) ON request_id = archive_name
