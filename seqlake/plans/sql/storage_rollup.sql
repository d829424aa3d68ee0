SELECT detail::INT AS detail, if(detail > 0, folder_machine_type, '*') AS machine_type,
       if(detail > 1, folder_instrument, '*') AS instrument,
       if(detail > 2, run_date[:7], '*') AS run_month,
       count(DISTINCT run_name) AS n_runs, count(*) AS n_files, count(error_code) AS n_errors,
       sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, unnest(range(4)) AS detail FROM {{_catalog}} WHERE run_date IS NOT NULL)
GROUP BY 1, 2, 3, 4
