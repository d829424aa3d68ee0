WITH known AS {{_current_codes}}, with_names AS {{_run_sightings}}
SELECT instrument, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY instrument ORDER BY number) - 1 AS last_missing,
       last_missing - number AS n_missing
FROM (SELECT DISTINCT folder_instrument AS instrument, folder_run_number::BIGINT AS number
      FROM {{_run_fields}} WHERE length(folder_run_number) <= 18)
QUALIFY n_missing > 0
