SELECT file_path, index_reads,
       CASE WHEN index_reads IS NULL THEN 'NO_INDEX_FIELD'
            WHEN length(index_reads) <= 2 THEN 'NO_BARCODE' ELSE 'OK' END AS outcome
FROM {{parse_headers}} WHERE error_code IS NULL
