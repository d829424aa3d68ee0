SELECT archive_dir, file_name, status, actual_md5 FROM {{_verified}}
