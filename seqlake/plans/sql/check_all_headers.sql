WITH records AS (
    SELECT *, if(header_label IS NULL, NULL, [instrument, run_number, flowcell_id, lane]) AS own,
           arg_min(own, record_no) FILTER (own IS NOT NULL) OVER (PARTITION BY folder, file_name)
               AS baseline
    FROM {{_records}}
)
SELECT folder, file_name, any_value(array_to_string(baseline, '_')) AS header_label,
       count(*) AS n_records, count(*) - count(own) AS n_unparsed,
       count(*) FILTER (own[:3] <> baseline[:3]) AS n_other_run,
       count(*) FILTER (own[:3] = baseline[:3] AND own <> baseline) AS n_other_lane,
       min(record_no) FILTER (own <> baseline) AS first_other_record
FROM records GROUP BY folder, file_name
