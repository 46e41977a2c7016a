-- One tag per token of every training fragment.
-- uses: training_fragments
WITH pieces AS (
    SELECT doc_id, fragment_index, unnest(found) AS token, generate_subscripts(found, 1) AS i
    FROM (SELECT *, regexp_extract_all(fragment_text, '(?s)\pL+|[0-9]+|.') AS found FROM training_fragments)
), placed AS (
    SELECT *, sum(length(token)) OVER (PARTITION BY doc_id, fragment_index ORDER BY i)::INT AS stop FROM pieces
), tokens AS (
    SELECT doc_id, fragment_index,
           (row_number() OVER (PARTITION BY doc_id, fragment_index ORDER BY i) - 1)::INT AS token_index,
           (stop - length(token))::INT AS start, stop AS "end", token
    FROM placed WHERE NOT regexp_matches(token, '[[:space:]\xa0]')
), owned AS (
    SELECT t.*, span
    FROM tokens t
    LEFT JOIN (SELECT doc_id, fragment_index, unnest(spans) AS span FROM training_fragments) s
      ON s.doc_id = t.doc_id AND s.fragment_index = t.fragment_index AND span.start < t."end" AND t.start < span."end"
    QUALIFY row_number() OVER (
        PARTITION BY t.doc_id, t.fragment_index, token_index ORDER BY span."end" - span.start DESC, span.start, span.label
    ) = 1
)
SELECT * EXCLUDE span, CASE
    WHEN span IS NULL THEN 'O'
    WHEN token_index = min(token_index) OVER (PARTITION BY doc_id, fragment_index, span) THEN 'B-' || span.label
    ELSE 'I-' || span.label END AS tag
FROM owned
