WITH known AS {{_current_codes}},
with_paths AS (
    SELECT strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d') AS event_day, file_path,
           count(*) AS n_events, max(size_bytes) AS size_bytes
    FROM {{_events}} WHERE event_kind = 'written' AND contains(name, 'fastq.gz') AND on_time
    GROUP BY ALL
)
SELECT event_day, coalesce(split_part(run_name, '_', 2), '') AS instrument,
       sum(n_events)::BIGINT AS n_events, count(*) AS n_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM {{_run_folders}} GROUP BY 1, 2
