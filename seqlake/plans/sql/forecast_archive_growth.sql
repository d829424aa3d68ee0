WITH monthly AS (
    SELECT regexp_extract(folder, '(?s)^(.*)/', 1) AS dest_dir,
           datediff('month', DATE '2000-01-01', make_timestamp(epoch_us(modified_at))) AS month,
           sum(size_bytes)::DOUBLE AS bytes
    FROM {{_store}} WHERE is_file AND in_archive GROUP BY ALL
), series AS (
    SELECT dest_dir, unnest(generate_series(min(month), (SELECT max(month) FROM monthly))) AS month
    FROM monthly GROUP BY dest_dir
), lines AS (
    SELECT dest_dir, sum(bytes) AS so_far, avg(coalesce(bytes, 0)) AS level, avg(month) AS centre,
           if(count(*) = 1, 0, regr_slope(coalesce(bytes, 0), month)) AS slope,
           unnest(generate_series(max(month) + 1, max(month) + 12)) AS target
    FROM series LEFT JOIN monthly USING (dest_dir, month) GROUP BY dest_dir
)
SELECT dest_dir, strftime(DATE '2000-01-01' + to_months(target::INT), '%Y-%m') AS forecast_month,
       greatest(level + slope * (target - centre), 0) AS added_bytes,
       so_far + sum(added_bytes) OVER (PARTITION BY dest_dir ORDER BY target) AS total_bytes
FROM lines
