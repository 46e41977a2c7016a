-- Every token with its offsets.
WITH pieces AS (
    SELECT note_id, unnest(found) AS token, generate_subscripts(found, 1) AS i
    FROM (SELECT note_id, regexp_extract_all(note_text, '(?s)\pL+|[0-9]+|.') AS found FROM note)
), placed AS (
    SELECT *, sum(length(token)) OVER (PARTITION BY note_id ORDER BY i)::INT AS stop FROM pieces
)
SELECT note_id, (row_number() OVER (PARTITION BY note_id ORDER BY i) - 1)::INT AS token_index,
       (stop - length(token))::INT AS start, stop AS "end", token
FROM placed
WHERE NOT regexp_matches(token, '[[:space:]\xa0]')
