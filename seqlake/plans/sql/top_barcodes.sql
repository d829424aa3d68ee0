SELECT header_label,
       row_number() OVER (PARTITION BY header_label ORDER BY count(*) DESC, index_reads)::INT
           AS barcode_rank,
       index_reads, count(*) AS n_reads,
       count(*) / sum(count(*)) OVER (PARTITION BY header_label) AS read_share
FROM {{_barcoded}} GROUP BY header_label, index_reads
QUALIFY barcode_rank <= 10
