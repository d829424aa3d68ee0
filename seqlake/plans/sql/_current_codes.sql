WITH revisions_back AS (SELECT 0 AS n) SELECT * FROM {{_known_codes}}
