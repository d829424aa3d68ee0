SELECT request_id, event_id, present, size_bytes,
       size_bytes > coalesce(min_file_size, 500000000) AS size_ok
FROM (
    SELECT request_id, event_id, min_file_size,
           coalesce(event_kind = 'written', listed.file_path IS NOT NULL) AS present,
           CASE WHEN event_id IS NULL THEN listed.size_bytes
                WHEN event_kind = 'written' THEN event.size_bytes END AS size_bytes
    FROM archive_requests
    LEFT JOIN store_files AS listed ON listed.file_path = forward_reads AND is_file
    LEFT JOIN (SELECT * FROM file_events WHERE event_kind IN ('written', 'deleted')) AS event
        ON event.file_path = forward_reads AND event_time <= submitted_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, event_id DESC) = 1
)
