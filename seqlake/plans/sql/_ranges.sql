-- Every range of 4,096 bytes of each file on the landing volume. An empty file has one.
SELECT file_path, start, content[start + 1:start + 4096] AS piece
FROM (SELECT file_path, coalesce(file_bytes, ''::BLOB) AS content,
             unnest(range(0, greatest(octet_length(file_bytes), 1), 4096)) AS start
      FROM landing_files WHERE is_file)
