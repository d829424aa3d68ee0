SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY dest_dir, submit_month) AS request_share
FROM (
    SELECT rtrim(asked.dest_dir, '/') AS dest_dir,
           strftime(make_timestamp(epoch_us(submitted_at)), '%Y-%m') AS submit_month,
           coalesce(error_code, if(conflict_kind IS NULL, 'READY', 'ARCHIVE_EXISTS')) AS outcome,
           count(*) AS n_requests, count(*) FILTER (allow_check_failures) AS n_lenient,
           count(*) FILTER (warnings <> '') AS n_warned
    FROM archive_requests AS asked JOIN {{validate_read_sets}} USING (request_id)
    LEFT JOIN {{find_archive_conflicts}} USING (request_id)
    GROUP BY 1, 2, 3
)
