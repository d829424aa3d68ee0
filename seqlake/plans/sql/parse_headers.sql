WITH with_lines AS (SELECT * FROM fastq_heads)
SELECT file_path, instrument, run_number, flowcell_id, lane, read_no, is_filtered, control_number,
       index_reads, header_label, header_error AS error_code
FROM {{_header_fields}}
