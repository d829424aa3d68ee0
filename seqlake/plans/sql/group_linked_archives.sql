WITH holders AS (SELECT DISTINCT md5, folder FROM {{_listed}} WHERE md5 <> md5('')),
links AS (
    SELECT folder AS a, lag(folder) OVER (PARTITION BY md5 ORDER BY folder) AS b FROM holders
    QUALIFY b IS NOT NULL
)
SELECT node AS archive_dir, component AS group_dir,
       count(*) OVER (PARTITION BY component) AS n_archives
FROM {{_components}}
