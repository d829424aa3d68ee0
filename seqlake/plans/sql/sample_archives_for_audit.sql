SELECT file_path AS archive_dir, folder AS dest_dir,
       row_number() OVER (PARTITION BY folder ORDER BY md5('audit-1:' || file_path), file_path)
           AS draw_no,
       count(*) OVER (PARTITION BY folder) AS n_archives
FROM {{_store}} WHERE NOT is_file AND regexp_matches(file_path, '_L[0-9]{3}$')
QUALIFY draw_no <= ceil(n_archives / 20)
