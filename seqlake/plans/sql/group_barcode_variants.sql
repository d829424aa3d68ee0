WITH variants AS MATERIALIZED (
    SELECT header_label, index_reads, header_label || ':' || index_reads AS node,
           length(index_reads) AS width, count(*) AS n_reads
    FROM {{_barcoded}} WHERE regexp_full_match(index_reads, '[ACGTN+]+') GROUP BY ALL
), links AS (
    SELECT one.node AS a, other.node AS b
    FROM variants AS one JOIN variants AS other USING (header_label, width)
    WHERE try(hamming(one.index_reads, other.index_reads)) <= 1
)
SELECT header_label, first(index_reads ORDER BY n_reads DESC, index_reads) AS main_barcode,
       count(*) AS n_variants, sum(n_reads)::BIGINT AS n_reads
FROM variants JOIN {{_components}} USING (node) GROUP BY header_label, component
