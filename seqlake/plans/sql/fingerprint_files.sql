SELECT file_path, sum(n_bytes)::BIGINT AS size_bytes, sum(n_leaves)::BIGINT AS n_ranges,
       sha256(string_agg(digest, '' ORDER BY branch)) AS fingerprint
FROM (SELECT file_path, start // (4096 * 512) AS branch, sum(octet_length(piece)) AS n_bytes,
             count(*) AS n_leaves, sha256(string_agg(sha256(piece), '' ORDER BY start)) AS digest
      FROM {{_ranges}} GROUP BY ALL)
GROUP BY file_path
