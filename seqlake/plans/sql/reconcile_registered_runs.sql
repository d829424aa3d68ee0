WITH known AS {{_current_codes}},
with_names AS (
    SELECT * FROM {{_run_sightings}}
    UNION ALL BY NAME SELECT run_name, registered_at FROM run_registrations
)
SELECT run_name, count(registered_at) AS n_registrations,
       count(*) FILTER (NOT in_archive) AS n_source_files,
       count(DISTINCT folder) FILTER (in_archive) AS n_archives,
       make_timestamp(epoch_us(min(registered_at))) AS first_registered_at
FROM {{_run_fields}} WHERE run_error IS NULL GROUP BY run_name
