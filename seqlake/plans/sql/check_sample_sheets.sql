SELECT request_id, sample_sheet, file_path IS NOT NULL AS sheet_ok, size_bytes
FROM archive_requests LEFT JOIN store_files ON file_path = sample_sheet AND is_file
