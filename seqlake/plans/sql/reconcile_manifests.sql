WITH listed AS (
    SELECT folder, file_name AS name, count(*) AS n_lines, count(DISTINCT md5) AS n_digests
    FROM {{_listed}} WHERE is_own GROUP BY ALL
)
SELECT folder AS archive_dir, name AS file_name,
       CASE WHEN file_path IS NULL THEN 'missing' WHEN n_digests > 1 THEN 'contradictory'
            WHEN is_fastq AND n_digests IS NULL THEN 'unlisted' END AS problem,
       coalesce(listed.n_lines, 0) AS n_lines
FROM listed FULL JOIN (SELECT * FROM {{_store}} WHERE is_file) USING (folder, name)
WHERE regexp_matches(folder, '_L[0-9]{3}$') AND problem IS NOT NULL
