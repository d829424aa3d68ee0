WITH bodies AS (
    SELECT file_path, try(decode(file_bytes)) AS body
    FROM landing_files WHERE is_file AND file_path LIKE '%.md5'
), listed AS (
    SELECT folder AS archive_dir, file_name, list(DISTINCT md5) AS digests
    FROM {{_manifest_lines}} WHERE is_own AND error_code IS NULL GROUP BY ALL
), stored AS (
    SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS archive_dir,
           string_split(file_path, '/')[-1] AS file_name, md5 AS actual_md5
    FROM {{checksum_files}}
)
SELECT archive_dir, file_name,
       CASE WHEN actual_md5 IS NULL THEN 'missing' WHEN digests IS NULL THEN 'unlisted'
            WHEN digests = [actual_md5] THEN 'ok' ELSE 'corrupt' END AS status,
       actual_md5, if(len(digests) = 1, digests[1], NULL) AS wanted_md5
FROM listed FULL JOIN stored USING (archive_dir, file_name)
WHERE regexp_matches(archive_dir, '_L[0-9]{3}$')
  AND (digests IS NOT NULL OR contains(file_name, 'fastq.gz'))
