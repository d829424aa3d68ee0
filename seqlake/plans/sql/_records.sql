-- Each unpacked record once, with the fields of its header.
WITH with_lines AS (
    SELECT DISTINCT *, header_line AS first_line, ends_with(file_name, '_R1_001.fastq.gz') AS is_r1
    FROM fastq_reads
)
SELECT * FROM {{_header_fields}}
