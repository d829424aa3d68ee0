SELECT run_name || '_L' || lpad(lane, greatest(3, length(lane))::INT, '0') AS archive_name,
       first(file_path ORDER BY size_bytes DESC, file_path) AS forward_reads,
       max(size_bytes) AS size_bytes, count(DISTINCT file_path) AS n_sources,
       count(request_id) AS n_requests
FROM {{_catalog}} LEFT JOIN archive_requests ON forward_reads = file_path
WHERE error_code IS NULL AND file_role = 'R1' AND lane IS NOT NULL
  AND archive_name NOT IN (SELECT archive_name FROM {{_finished_archives}})
GROUP BY 1
