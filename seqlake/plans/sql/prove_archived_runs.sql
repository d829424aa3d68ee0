WITH known AS {{_current_codes}}, fastq AS (
    SELECT file_path, coalesce(file_bytes, ''::BLOB) AS content,
           regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder
    FROM landing_files WHERE is_file AND contains(string_split(file_path, '/')[-1], 'fastq.gz')
), with_paths AS (
    SELECT * FROM fastq WHERE NOT regexp_matches(folder, '_L[0-9]{3}$')
), copies AS (
    SELECT *, regexp_extract(folder, '([^/]*)_L[0-9]{3}$', 1) AS run_name FROM fastq
    WHERE folder IN (SELECT archive_dir FROM {{_verified}} GROUP BY 1 HAVING bool_and(status = 'ok'))
), proven AS (
    SELECT s.file_path, s.run_dir, octet_length(s.content) AS size_bytes,
           count(DISTINCT c.folder) AS n_archives, min(c.file_path) AS copy_path
    FROM {{_run_folders}} s LEFT JOIN copies c ON c.run_name = s.run_name AND c.content = s.content
    WHERE s.run_dir IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN n_archives = 0 THEN 'unproven'
               WHEN min(n_archives) OVER (PARTITION BY run_dir) = 0 THEN 'held'
               ELSE 'clearable' END AS status
FROM proven
