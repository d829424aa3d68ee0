WITH pairs AS (
    SELECT archive_dir || '/' || file_name AS damaged, source_path
    FROM {{find_repair_sources}} WHERE status = 'corrupt' AND source_path IS NOT NULL
), pieces AS (
    SELECT damaged, source_path, start, any_value(piece) FILTER (file_path = damaged) AS own,
           any_value(piece) FILTER (file_path = source_path) AS other
    FROM pairs JOIN {{_ranges}} ON file_path IN (damaged, source_path) GROUP BY ALL
), compared AS (
    SELECT *, list_filter(
        range(4096),
        lambda i: coalesce(own, ''::BLOB)[i + 1:i + 1] != coalesce(other, ''::BLOB)[i + 1:i + 1]
    ) AS changed
    FROM pieces
)
SELECT damaged AS file_path, source_path, count(*) AS n_ranges,
       count(*) FILTER (own IS DISTINCT FROM other) AS n_differing,
       min(start + changed[1]) AS first_difference
FROM compared GROUP BY ALL
