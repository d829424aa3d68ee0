-- The non-empty lines of each `body` in `bodies`.
SELECT manifest_path, line_no::INT AS line_no,
       if(well_formed, split_part(line, chr(9), 1), NULL) AS file_name,
       if(well_formed, lower(split_part(line, chr(9), 2)), NULL) AS md5,
       if(well_formed, NULL, 'BAD_LINE') AS error_code,
       regexp_extract(manifest_path, '(?s)^(.*)/', 1) AS folder,
       manifest_path = folder || '/' || string_split(folder, '/')[-1] || '.md5' AS is_own
FROM (
    SELECT *, regexp_replace(raw, '\r$', '') AS line,
           regexp_full_match(line, '[^\t/]+\t[[:xdigit:]]{32}') AS well_formed
    FROM (SELECT file_path AS manifest_path, unnest(string_split(body, chr(10))) AS raw,
                 generate_subscripts(string_split(body, chr(10)), 1) AS line_no
          FROM bodies)
) WHERE line <> ''
