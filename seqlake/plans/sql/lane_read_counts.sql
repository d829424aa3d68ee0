SELECT header_label, count(*) AS n_reads, count(*) FILTER (is_filtered = 'Y') AS n_filtered,
       count(*) FILTER (regexp_full_match(control_number, '[0-9]*[1-9][0-9]*')) AS n_control,
       count(*) FILTER (length(index_reads) > 2) AS n_barcoded,
       coalesce(sum(length(bases)), 0)::BIGINT AS n_bases
FROM {{_records}} WHERE is_r1 AND header_label IS NOT NULL GROUP BY header_label
