SELECT file_path, name_lane, file_role, name_error AS error_code FROM {{_catalog}}
