-- The distinct gold spans of every document.
-- uses: annotation_lines
WITH spans AS (
    SELECT DISTINCT doc_id, start, "end", label, content[start + 1:"end"] AS lexical_variant
    FROM (SELECT doc_id, content, label, unnest(pairs, recursive := true) FROM annotation_lines WHERE is_span_line)
    WHERE start < "end" AND "end" <= length(content)
)
SELECT doc_id, split_part(doc_id, '/', 1) AS corpus, start, "end", label, lexical_variant
FROM (SELECT file_path[:-5] AS doc_id FROM standoff_files WHERE file_path LIKE '%.txt') LEFT JOIN spans USING (doc_id)
