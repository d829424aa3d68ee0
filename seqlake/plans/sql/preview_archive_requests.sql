SELECT request_id, status, error_code, warnings, archive_dir, n_files, conflict_kind, claimed_by
FROM {{validate_read_sets}}
LEFT JOIN (SELECT request_id, archive_dir, count(*) AS n_files FROM {{plan_archive}} GROUP BY ALL)
    USING (request_id)
LEFT JOIN (SELECT * EXCLUDE (archive_dir) FROM {{find_archive_conflicts}}) USING (request_id)
