SELECT archive_dir, file_name, status, wanted_md5, count(file_path) AS n_sources,
       min(file_path) AS source_path
FROM {{_verified}} LEFT JOIN {{checksum_files}} ON md5 = wanted_md5
WHERE status IN ('corrupt', 'missing') GROUP BY ALL
