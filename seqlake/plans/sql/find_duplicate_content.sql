SELECT md5, count(*) AS n_copies, count(DISTINCT folder_name) AS n_archive_names,
       first(file_path ORDER BY size_bytes DESC, file_path) AS keep_path,
       (sum(size_bytes) - max(size_bytes))::BIGINT AS spare_bytes
FROM (SELECT DISTINCT md5, folder || '/' || file_name AS file_path FROM {{_listed}})
JOIN {{_store}} USING (file_path)
WHERE is_file AND md5 <> md5('') GROUP BY md5 HAVING count(*) > 1
