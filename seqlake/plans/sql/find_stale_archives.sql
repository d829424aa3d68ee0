WITH sources AS (
    SELECT *, lpad(name_lane, greatest(3, length(name_lane))::INT, '0') AS padded,
           if(contains(name, '_L'), name, replace(name, '_S0_', '_S0_L' || padded || '_')) AS wanted
    FROM {{_catalog}} WHERE error_code IS NULL AND NOT in_archive
)
SELECT copy.file_path, source.file_path AS source_path,
       CASE WHEN source.size_bytes <> copy.size_bytes THEN 'size_differs'
            WHEN source.modified_at > copy.modified_at THEN 'source_newer' END AS reason
FROM {{_store}} AS copy
JOIN sources AS source ON copy.folder_name = run_name || '_L' || padded AND copy.name = wanted
WHERE copy.is_fastq AND copy.in_archive
QUALIFY reason IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY copy.file_path ORDER BY source.modified_at DESC, source.file_path DESC)
