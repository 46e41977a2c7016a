-- Every line of every annotation file that has a text, parsed if it is a span line.
WITH lines AS (
    SELECT a.file_path[:-5] AS doc_id, t.file_text AS content, unnest(string_split(a.file_text, chr(10))) AS line,
           generate_subscripts(string_split(a.file_text, chr(10)), 1)::INT AS line_number
    FROM standoff_files a JOIN standoff_files t ON t.file_path = a.file_path[:-5] || '.txt'
    WHERE a.file_path LIKE '%.ann'
)
SELECT *, regexp_matches(line, '^T\d+\t[^[:space:]]+ \d+ \d+(;\d+ \d+)*\t') AS is_span_line,
       split_part(line, chr(9), 2) AS body, split_part(body, ' ', 1) AS label,
       list_transform(string_split(body[length(label) + 2:], ';'), lambda pair: {
           start: try_cast(split_part(pair, ' ', 1) AS INT), "end": try_cast(split_part(pair, ' ', 2) AS INT)
       }) AS pairs
FROM lines
