-- Every regular file of the store, with its first line.
SELECT files.*, first_line, heads.file_path IS NULL OR read_error IS NOT NULL AS unreadable
FROM {{_store}} AS files LEFT JOIN fastq_heads AS heads USING (file_path)
WHERE is_file
