WITH known AS {{_current_codes}},
opened AS (
    SELECT *, false AS unreadable FROM {{_events}}
    WHERE event_kind = 'written' AND contains(name, 'fastq.gz')
)
SELECT event_id, file_path, make_timestamp(epoch_us(event_time)) AS event_time,
       concat_ws(',', if(run_ok, NULL, 'run_number'), if(instrument_ok, NULL, 'instrument'),
                 if(flowcell_ok, NULL, 'flowcell_id'), if(lane_ok, NULL, 'lane'),
                 if(read_ok, NULL, 'read_no')) AS mismatched
FROM {{_described}} WHERE error_code IS NULL AND NOT all_ok
