SELECT folder_name AS archive_name, min(modified_at) AS archived_at FROM {{_store}}
WHERE is_file AND ends_with(file_path, '/' || folder_name || '/' || folder_name || '.md5')
GROUP BY 1
