WITH records AS MATERIALIZED {{_records}},
pairs AS (
    SELECT *, left(r1_name, -15) || mate_role || '_001.fastq.gz' AS mate_name
    FROM (SELECT *, unnest(['R2', 'I1', 'I2']) AS mate_role
          FROM (SELECT DISTINCT folder, file_name AS r1_name FROM records WHERE is_r1))
), forward AS (
    SELECT folder, r1_name, mate_role, record_no, read_id, true AS in_r1
    FROM pairs JOIN records USING (folder) WHERE file_name = r1_name
), mate AS (
    SELECT folder, r1_name, mate_role, record_no, read_id, true AS in_mate
    FROM pairs JOIN records USING (folder) WHERE file_name = mate_name
)
SELECT folder, r1_name, mate_role, count(*) FILTER (in_r1 AND in_mate) AS n_paired,
       count(*) FILTER (in_mate IS NULL) AS n_r1_only,
       count(*) FILTER (in_r1 IS NULL) AS n_mate_only,
       count(*) FILTER (in_r1 AND in_mate AND (forward.read_id = mate.read_id) IS NOT TRUE)
           AS n_different,
       min(record_no) FILTER ((forward.read_id = mate.read_id) IS NOT TRUE) AS first_problem
FROM forward FULL JOIN mate USING (folder, r1_name, mate_role, record_no)
GROUP BY 1, 2, 3 HAVING any_value(mate_role) = 'R2' OR bool_or(in_mate)
