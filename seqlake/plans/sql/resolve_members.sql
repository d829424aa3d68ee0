SELECT request_id, ordinal, file_path, size_bytes, header_label, error_code FROM {{_members}}
