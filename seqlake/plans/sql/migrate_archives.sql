WITH stored AS (
    SELECT file_path, coalesce(file_bytes, ''::BLOB) AS content,
           string_split(file_path, '/')[-1] = string_split(file_path, '/')[-2] || '.md5' AS closes
    FROM landing_files WHERE is_file AND regexp_matches(file_path, '_L[0-9]{3}/[^/]*$')
), listed AS (
    SELECT archive_dir || '/' || file_name AS file_path, status AS verified, wanted_md5
    FROM {{_verified}}
    WHERE status != 'unlisted' AND file_path NOT IN (SELECT file_path FROM stored WHERE closes)
), intact AS (
    SELECT wanted_md5, any_value(content) AS original
    FROM listed JOIN stored USING (file_path) WHERE verified = 'ok' GROUP BY ALL
), files AS (
    SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, closes, content,
           if(verified IS NULL, content, original) AS wanted, octet_length(wanted) AS size
    FROM listed FULL JOIN stored USING (file_path) LEFT JOIN intact USING (wanted_md5)
), judged AS (
    SELECT *, CASE WHEN wanted IS NULL THEN 'unproven'
                   WHEN closes AND bool_or(wanted IS NULL) OVER (PARTITION BY folder) THEN 'held'
                   ELSE 'copied' END AS status
    FROM files
), cut AS (
    SELECT *, if(status = 'copied', range(0, greatest(size, 1), 4096), NULL) AS starts FROM judged
)
SELECT file_path, status, len(starts) AS n_ranges, 0 * n_ranges AS n_resumed,
       len(list_filter(
           starts,
           lambda i: content[i + 1:least(i + 4096, size)] IS DISTINCT FROM wanted[i + 1:i + 4096]
       )) AS n_borrowed,
       0 * n_ranges AS n_lost, NULL::VARCHAR AS error_detail
FROM cut
