-- Each event of the change feed once.
SELECT DISTINCT *, string_split(file_path, '/')[-1] AS name,
       regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
       epoch_us(received_at) - epoch_us(event_time) <= 86400e6 AS on_time
FROM file_events
