SELECT '/restored/' || regexp_extract(archive_dir, '([^/]*)_L[0-9]{3}$', 1) || '/' || file_name
           AS target_path,
       if(bool_or(good), 'restored', 'no_good_copy') AS status, count(*) FILTER (good) AS n_good,
       min(archive_dir) FILTER (good) AS source_dir,
       arg_min(actual_md5, archive_dir) FILTER (good) AS md5
FROM (SELECT * EXCLUDE (status), status = 'ok' AS good FROM {{_verified}}) GROUP BY 1
