SELECT folder, file_name, count(*) AS n_ids, sum(n_records - 1)::BIGINT AS n_extra,
       count(*) FILTER (n_files > 1) AS n_shared
FROM (SELECT folder, file_name, count(*) AS n_records,
             count(*) OVER (PARTITION BY read_id) AS n_files
      FROM {{_records}} WHERE is_r1 AND read_id IS NOT NULL GROUP BY folder, file_name, read_id)
GROUP BY ALL HAVING n_extra > 0 OR n_shared > 0
