SELECT file_path, instrument, instrument_code, machine_type
FROM (SELECT *, regexp_replace(instrument, '[0-9]', '', 'g') AS instrument_code
      FROM {{parse_headers}})
LEFT JOIN {{_current_codes}} USING (instrument_code)
