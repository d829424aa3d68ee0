-- The store's FASTQ files with an accepted name, grouped by the path of their R1 file.
SELECT left(file_path, -length(name)) || regexp_replace(name, file_role, 'R1') AS forward_reads,
       in_archive, run_name IS NOT NULL AS in_run,
       list(file_role) AS roles, sum(size_bytes)::BIGINT AS total_bytes
FROM {{_catalog}} WHERE file_role IS NOT NULL GROUP BY ALL
