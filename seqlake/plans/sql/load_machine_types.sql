WITH lines AS (
    SELECT revision, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT revision, regexp_split_to_array(body, '\r\n|\r|\n') AS lines
          FROM machine_type_files)
), unquoted AS (
    SELECT revision, line_no,
           list_transform(string_split(line, chr(9)), lambda cell:
               if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM lines
), stripped AS (
    SELECT revision, line_no,
           list_transform(cells, lambda cell:
               regexp_replace(cell, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS cells
    FROM unquoted
    WHERE NOT (line_no = 1 AND lower(unquoted.cells[1]) IN ('instrument_code', 'code'))
), listed AS (
    SELECT revision, cells[1] AS instrument_code, arg_max(cells[2], line_no) AS machine_type
    FROM stripped WHERE cells[1] <> '' AND cells[2] <> '' GROUP BY ALL
)
SELECT *, false AS is_fallback FROM listed
UNION ALL
SELECT revision, unnest((SELECT list(built_in) FROM {{_built_in_codes}} AS built_in),
                        recursive := true), true
FROM machine_type_files WHERE revision NOT IN (SELECT revision FROM listed)
