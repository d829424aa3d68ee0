WITH deciding AS (
    SELECT * FROM {{_events}} WHERE event_kind IN ('written', 'deleted')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY event_time DESC, event_id DESC) = 1
), written AS (
    SELECT * FROM deciding WHERE event_kind = 'written'
), entries AS (
    SELECT file_path, is_file, size_bytes FROM main.store_files ANTI JOIN deciding USING (file_path)
    UNION ALL SELECT file_path, true, coalesce(size_bytes, 0) FROM written
),
-- These two stand in for the input tables of their names.
store_files AS MATERIALIZED (
    SELECT * FROM entries
    UNION SELECT folder, false, 0 FROM written
    WHERE regexp_matches(folder, '_L[0-9]{3}$') AND folder NOT IN (SELECT file_path FROM entries)
), fastq_heads AS MATERIALIZED (
    SELECT * FROM main.fastq_heads ANTI JOIN deciding USING (file_path)
    UNION ALL BY NAME SELECT file_path, first_line FROM written
)
SELECT * FROM {{preview_archive_requests}}
