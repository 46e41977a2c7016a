-- The annotated paragraphs of the training texts.
-- uses: standoff_spans
WITH pieces AS (
    SELECT doc_id, unnest(found) AS fragment_text, (generate_subscripts(found, 1) - 1)::INT AS fragment_index
    FROM (SELECT file_path[:-5] AS doc_id, string_split(file_text, chr(10) || chr(10)) AS found
          FROM standoff_files WHERE file_path LIKE '%.txt')
), placed AS (
    SELECT *, length(fragment_text)::INT AS size,
           (sum(length(fragment_text) + 2) OVER (PARTITION BY doc_id ORDER BY fragment_index) - size - 2)::INT
               AS fragment_start
    FROM pieces
), clipped AS (
    SELECT DISTINCT doc_id, fragment_index, fragment_start, fragment_text,
           {start: greatest(start - fragment_start, 0), "end": least("end" - fragment_start, size), label: label} AS span
    FROM placed JOIN standoff_spans USING (doc_id)
    WHERE corpus = 'train' AND label IS NOT NULL
)
SELECT doc_id, fragment_index, fragment_start, fragment_text,
       len(regexp_extract_all(fragment_text, '\pL+|[0-9]+|[^[:space:]\xa0]'))::INT AS n_tokens,
       list(span ORDER BY span) AS spans
FROM clipped WHERE span.start < span."end" GROUP BY doc_id, fragment_index, fragment_start, fragment_text
