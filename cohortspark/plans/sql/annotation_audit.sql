-- Missing files and faulty span lines.
-- uses: annotation_lines
WITH judged AS (
    SELECT doc_id || '.ann' AS file_path, line_number, CASE
        WHEN NOT is_span_line THEN 'malformed'
        WHEN len(list_filter(pairs, lambda p: p.start < p."end" AND p."end" <= length(content))) < len(pairs)
            THEN 'bad_offsets'
        WHEN regexp_replace(regexp_replace(line, '^[^\t]*\t[^\t]*\t', ''), '\r$', '') <> regexp_replace(
                array_to_string(list_transform(pairs, lambda p: content[p.start + 1:p."end"]), ' '), '[\n\r]', ' ', 'g')
            THEN 'quote_differs'
        WHEN line_number > min(line_number) OVER (PARTITION BY doc_id, body, is_span_line) THEN 'repeated'
    END AS problem
    FROM annotation_lines WHERE line LIKE 'T%'
)
SELECT * FROM judged WHERE problem IS NOT NULL
UNION ALL
SELECT file_path, 0, 'no_annotations' FROM standoff_files
WHERE file_path LIKE '%.txt' AND file_path[:-5] || '.ann' NOT IN (SELECT file_path FROM standoff_files)
UNION ALL
SELECT file_path, 0, 'no_text' FROM standoff_files
WHERE file_path LIKE '%.ann' AND file_path[:-5] || '.txt' NOT IN (SELECT file_path FROM standoff_files)
