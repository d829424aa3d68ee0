SELECT request_id, event_id, file_path, event_kind,
       make_timestamp(epoch_us(asked.submitted_at)) AS submitted_at,
       make_timestamp(epoch_us(event.event_time)) AS event_time
FROM archive_requests AS asked JOIN {{_events}} AS event ON file_path = forward_reads
WHERE event_kind IN ('written', 'deleted') AND on_time
  AND epoch_us(event.event_time) - epoch_us(asked.submitted_at) BETWEEN 1 AND 86400e6
