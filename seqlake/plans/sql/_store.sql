-- The store's listing, with the parts of each path.
SELECT * EXCLUDE (parts), parts[-1] AS name, coalesce(parts[-2], '') AS folder_name,
       regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
       is_file AND contains(parts[-1], 'fastq.gz') AS is_fastq,
       regexp_matches(folder, '_L[0-9]{3}$') AS in_archive
FROM (SELECT *, string_split(file_path, '/') AS parts FROM store_files)
