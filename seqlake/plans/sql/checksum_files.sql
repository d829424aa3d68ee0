SELECT file_path, coalesce(octet_length(file_bytes), 0) AS size_bytes,
       md5(coalesce(file_bytes, ''::BLOB)) AS md5
FROM landing_files WHERE is_file
