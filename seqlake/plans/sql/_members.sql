SELECT request_id, ordinal, file_path, stored.* EXCLUDE (file_path, error_code),
       if(stored.file_path IS NULL, 'MISSING_FILE', stored.error_code) AS error_code
FROM {{expand_read_sets}} LEFT JOIN {{_described_store}} AS stored USING (file_path)
