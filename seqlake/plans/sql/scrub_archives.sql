WITH listed AS (
    SELECT archive_dir || '/' || file_name AS file_path, status AS verified, wanted_md5
    FROM {{_verified}} WHERE status != 'unlisted'
), stored AS (
    SELECT file_path, coalesce(file_bytes, ''::BLOB) AS content FROM landing_files WHERE is_file
), intact AS (
    SELECT wanted_md5, any_value(content) AS original
    FROM listed JOIN stored USING (file_path) WHERE verified = 'ok' GROUP BY ALL
), compared AS (
    SELECT file_path, verified, octet_length(original) // 4096 + 1 AS n_ranges, list_filter(
        range(0, octet_length(original) + 1, 4096),
        lambda i: content[i + 1:i + 4096] != original[i + 1:i + 4096]
    ) AS damaged
    FROM listed LEFT JOIN stored USING (file_path) LEFT JOIN intact USING (wanted_md5)
)
SELECT file_path, if(verified = 'corrupt' AND n_ranges IS NULL, 'unproven', verified) AS status,
       n_ranges, if(verified = 'missing', 0, coalesce(n_ranges, 0)) AS n_checked,
       coalesce(len(damaged), 0) AS n_damaged, damaged[1] AS first_damage
FROM compared
