WITH asked AS (
    SELECT request_id, forward_reads, lane, string_split(forward_reads, '/')[-1] AS name,
           regexp_extract(forward_reads, '(?s)^.*/') AS prefix,
           CASE WHEN lane IS NULL OR NOT regexp_matches(name, '(?s)R1_001.fastq') THEN ['R1']
                WHEN has_index IS FALSE THEN ['R1', 'R2']
                ELSE ['R1', 'R2', 'I1', 'I2'] END AS roles
    FROM archive_requests LEFT JOIN {{parse_headers}} ON file_path = forward_reads
)
SELECT request_id, ordinal::INT AS ordinal, member_role,
       CASE WHEN ordinal = 0 THEN forward_reads
            WHEN NOT contains(name, '_L') THEN prefix || replace(name, 'R1', member_role)
            WHEN ends_with(name, 'L00' || lane || '_R1_001.fastq.gz')
                THEN forward_reads[:-16] || member_role || '_001.fastq.gz'
            ELSE forward_reads END AS file_path
FROM (SELECT *, unnest(roles) AS member_role, generate_subscripts(roles, 1) - 1 AS ordinal
      FROM asked)
