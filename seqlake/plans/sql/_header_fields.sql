-- The rows of `with_lines`, with the fields of their `first_line`.
SELECT * EXCLUDE (text, words, before_space, after_space),
       before_space[1] AS instrument, before_space[2] AS run_number,
       before_space[3] AS flowcell_id, before_space[4] AS lane,
       after_space[1] AS read_no, after_space[2] AS is_filtered,
       after_space[3] AS control_number, after_space[4] AS index_reads,
       before_space[1] || '_' || before_space[2] || '_' || before_space[3] || '_'
           || before_space[4] AS header_label,
       if(words IS NULL, 'BAD_HEADER', NULL) AS header_error,
       '@' || words[1] AS read_id
FROM (
    SELECT *, regexp_replace(first_line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS text,
           if(text LIKE '@%', string_split(text[2:], ' '), NULL) AS words,
           string_split(words[1], ':') AS before_space,
           string_split(text[length(words[1]) + 3:], ':') AS after_space
    FROM with_lines
)
