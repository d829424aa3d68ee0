SELECT folder, file_name, record_no,
       CASE WHEN header_line || bases || plus_line || qualities IS NULL THEN 'INCOMPLETE'
            WHEN header_error IS NOT NULL THEN header_error
            WHEN plus_line NOT LIKE '+%' THEN 'BAD_SEPARATOR'
            WHEN length(bases) <> length(qualities) THEN 'LENGTH_MISMATCH'
            WHEN regexp_matches(bases, '[^ACGTNacgtn]') THEN 'BAD_BASE'
            WHEN regexp_matches(qualities, '[^!-~]') THEN 'BAD_QUALITY' END AS error_code
FROM {{_records}} WHERE error_code IS NOT NULL
