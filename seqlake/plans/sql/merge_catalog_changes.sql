WITH known AS {{_current_codes}},
deciding AS (
    SELECT * FROM {{_events}}
    WHERE event_kind IN ('written', 'deleted') AND contains(name, 'fastq.gz')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY event_time DESC, event_id DESC) = 1
), opened AS (
    SELECT file_path, size_bytes, first_line, false AS unreadable, event_id
    FROM deciding WHERE event_kind = 'written'
    UNION ALL
    SELECT file_path, size_bytes, first_line, unreadable, NULL FROM {{_opened_store}}
    WHERE is_fastq AND file_path NOT IN (SELECT file_path FROM deciding)
)
SELECT file_path, size_bytes, header_label, run_name, error_code, event_id FROM {{_described}}
