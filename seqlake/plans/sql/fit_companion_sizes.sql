WITH sound AS MATERIALIZED (SELECT * FROM {{_catalog}} WHERE error_code IS NULL AND size_bytes > 0),
pairs AS (
    SELECT own.file_path, own.folder_machine_type, own.file_role, own.size_bytes,
           r1.size_bytes AS r1_bytes, ln(r1.size_bytes) AS x, ln(own.size_bytes) AS y
    FROM sound AS own JOIN sound AS r1
        ON r1.folder = own.folder AND r1.name = regexp_replace(own.name, own.file_role, 'R1')
    WHERE own.file_role <> 'R1'
)
SELECT file_path, size_bytes, r1_bytes,
       exp(avg(y) OVER peers + (x - avg(x) OVER peers)
           * if(min(r1_bytes) OVER peers = max(r1_bytes) OVER peers, 0, regr_slope(y, x) OVER peers)
       ) AS expected_bytes,
       size_bytes < expected_bytes / 2 AS is_suspect
FROM pairs WINDOW peers AS (PARTITION BY folder_machine_type, file_role)
