WITH writes AS (
    SELECT folder, file_path, epoch_us(event_time) AS micros,
           micros - lag(micros) OVER (PARTITION BY folder ORDER BY micros) > 1800e6 AS after_pause
    FROM {{_events}} WHERE event_kind = 'written' AND on_time
)
SELECT folder, make_timestamp(min(micros)) AS started_at,
       make_timestamp(max(micros)) AS last_write_at, count(*) AS n_events,
       count(DISTINCT file_path) AS n_files
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY folder ORDER BY micros) AS session
      FROM writes)
GROUP BY folder, session
