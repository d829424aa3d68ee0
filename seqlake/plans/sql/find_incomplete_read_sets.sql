SELECT forward_reads,
       array_to_string(list_filter(needed, lambda role: NOT list_contains(roles, role)), ',')
           AS missing_roles,
       len(roles) AS n_files, total_bytes
FROM (SELECT *, ['R1', 'R2', 'I1', 'I2'][:if(list_has_any(roles, ['I1', 'I2']), 4, 2)] AS needed
      FROM {{_read_sets}} WHERE NOT in_archive AND in_run
          AND regexp_matches(forward_reads, '/Undetermined_S0_(L00[1-8]_)?R1_001\.fastq\.gz$'))
WHERE NOT list_has_all(roles, needed)
