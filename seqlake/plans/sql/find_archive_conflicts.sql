SELECT request_id, archive_dir, if(is_there, 'exists', 'claimed') AS conflict_kind,
       if(is_there, NULL, first_id) AS claimed_by
FROM (SELECT *, archive_dir IN (SELECT file_path FROM store_files) AS is_there,
             min(request_id) OVER (PARTITION BY archive_dir) AS first_id
      FROM {{plan_archive}} WHERE ordinal = 0)
WHERE is_there OR request_id > first_id
