WITH roles AS (
    SELECT folder, parts['lane'] AS lane, parts['role'] AS role, min(event_time) AS seen_at,
           min(event_time) FILTER (size_bytes > 500000000) AS reached_at
    FROM (SELECT *, regexp_extract(name,
                        '^Undetermined_S0_(?:L00([1-8])_)?([RI][12])_001\.fastq\.gz$',
                        ['lane', 'role']) AS parts
          FROM {{_events}} WHERE event_kind = 'written')
    WHERE role <> '' GROUP BY ALL
)
SELECT folder, lane, make_timestamp(epoch_us(seen_at)) AS first_seen_at,
       if(len(reached) = 4, make_timestamp(epoch_us(last_reached_at)), NULL) AS completed_at,
       coalesce(array_to_string(list_filter(['R1', 'R2', 'I1', 'I2'],
           lambda role: NOT list_contains(reached, role)), ','), '') AS waiting_for
FROM (SELECT folder, lane, min(seen_at) AS seen_at, max(reached_at) AS last_reached_at,
             coalesce(list(role) FILTER (reached_at IS NOT NULL), []) AS reached
      FROM roles GROUP BY ALL)
