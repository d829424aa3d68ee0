SELECT request_id, ordinal, file_path, size_bytes,
       coalesce(asked.min_file_size, 500000000) AS min_file_size,
       size_bytes > coalesce(asked.min_file_size, 500000000) AS size_ok
FROM {{expand_read_sets}}
JOIN store_files USING (file_path) JOIN archive_requests AS asked USING (request_id)
WHERE is_file
