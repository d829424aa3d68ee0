WITH bodies AS (SELECT * FROM manifest_files)
SELECT manifest_path, line_no, file_name, md5, error_code FROM {{_manifest_lines}}
