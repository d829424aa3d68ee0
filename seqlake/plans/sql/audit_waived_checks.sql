WITH judged AS MATERIALIZED (
    SELECT request_id, forward_reads, status, error_code, (submitted_at, request_id) AS position,
           allow_check_failures IS TRUE AS lenient, has_index IS NOT FALSE AS indexed,
           coalesce(min_file_size, 500000000) AS threshold
    FROM archive_requests JOIN {{validate_read_sets}} USING (request_id)
)
SELECT passed.request_id, failed.request_id AS rejected_id, failed.error_code AS rejected_code,
       count(*) OVER (PARTITION BY passed.request_id) AS n_rejected,
       passed.lenient AND NOT failed.lenient AS became_lenient,
       passed.threshold < failed.threshold AS lowered_size,
       failed.indexed AND NOT passed.indexed AS dropped_index
FROM judged AS passed JOIN judged AS failed USING (forward_reads)
WHERE passed.status = 'ready' AND failed.status = 'rejected' AND failed.position < passed.position
QUALIFY row_number() OVER (PARTITION BY passed.request_id ORDER BY failed.position DESC) = 1
