SELECT file_path, event_kind = 'written' AS present,
       if(event_kind = 'written', event.size_bytes, NULL) AS size_bytes, event_id AS last_event_id,
       make_timestamp(epoch_us(event_time)) AS last_changed_at,
       count(*) FILTER (event_kind = 'written') OVER (PARTITION BY file_path) AS n_writes
FROM {{_events}} AS event WHERE event_kind IN ('written', 'deleted')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY event_time DESC, event_id DESC) = 1
