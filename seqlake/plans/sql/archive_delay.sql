WITH known AS {{_current_codes}},
with_names AS (
    SELECT left(archive_name, -5) AS run_name, make_timestamp(epoch_us(archived_at))::DATE AS day
    FROM {{_finished_archives}} WHERE regexp_matches(archive_name, '_L[0-9]{3}$')
), dated AS (
    SELECT folder_machine_type AS machine_type, day, try_cast(run_date AS DATE) AS run_day
    FROM {{_run_fields}} WHERE regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT machine_type, run_year, n_lanes, delays[(n_lanes + 1) // 2] AS median_days,
       delays[(9 * n_lanes + 9) // 10] AS p90_days, delays[n_lanes] AS max_days
FROM (SELECT machine_type, year(run_day)::INT AS run_year, count(*) AS n_lanes,
             list_sort(list((day - run_day)::INT)) AS delays
      FROM dated WHERE year(run_day) >= 1 GROUP BY ALL)
