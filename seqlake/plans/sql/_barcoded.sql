SELECT * FROM {{_records}} WHERE is_r1 AND header_label IS NOT NULL AND length(index_reads) > 2
