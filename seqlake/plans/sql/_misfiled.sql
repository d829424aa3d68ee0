SELECT * FROM {{_catalog}}
WHERE error_code IS NULL AND header_label IS NOT NULL
  AND NOT (instrument_ok AND run_ok AND flowcell_ok)
