WITH copies AS (
    SELECT folder_name, name, size_bytes FROM {{_store}} AS file
    JOIN {{_listed}} AS line ON line.folder = file.folder AND file_name = name
    WHERE is_file AND is_own
), sources AS (
    SELECT *, lpad(name_lane, greatest(3, length(name_lane))::INT, '0') AS padded,
           if(contains(name, '_L'), name, replace(name, '_S0_', '_S0_L' || padded || '_')) AS wanted
    FROM {{_catalog}} WHERE run_dir IS NOT NULL AND NOT in_archive
)
SELECT run_dir, count(*) AS n_files, count(*) FILTER (safe) AS n_safe,
       sum(size_bytes)::BIGINT AS total_bytes, bool_and(safe) AS reclaimable
FROM (SELECT *, error_code IS NULL AND EXISTS (
          SELECT * FROM copies
          WHERE copies.folder_name = run_name || '_L' || padded AND copies.name = wanted
            AND copies.size_bytes = sources.size_bytes) AS safe
      FROM sources)
GROUP BY run_dir
