-- The rows of `with_paths`, with the outermost run folder in their `file_path`. Needs `known`.
SELECT * FROM with_paths LEFT JOIN (
    SELECT file_path, arg_min(parts[depth], depth) AS run_name,
           arg_min(array_to_string(parts[:depth], '/'), depth) AS run_dir
    FROM (SELECT *, string_split(parts[depth], '_') AS segments
          FROM (SELECT *, generate_subscripts(parts, 1) AS depth
                FROM (SELECT DISTINCT file_path, string_split(file_path, '/') AS parts
                      FROM with_paths)))
    WHERE len(segments) >= 4
      AND regexp_full_match(segments[1], '[0-9]+') AND regexp_full_match(segments[3], '[0-9]+')
      AND regexp_replace(segments[2], '[0-9]', '', 'g') IN (SELECT instrument_code FROM known)
    GROUP BY file_path
) USING (file_path)
