-- The machine types of the revision `revisions_back.n` places below the highest.
WITH chosen AS (
    SELECT revision FROM machine_type_files
    QUALIFY row_number() OVER (ORDER BY revision DESC) - 1 = (SELECT n FROM revisions_back)
)
SELECT instrument_code, machine_type FROM {{load_machine_types}} JOIN chosen USING (revision)
UNION ALL
SELECT * FROM {{_built_in_codes}} WHERE NOT EXISTS (SELECT * FROM chosen)
