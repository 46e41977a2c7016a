-- Every trimmed sentence with its offsets. Each cut takes the place of one white-space character.
WITH pieces AS (
    SELECT note_id, unnest(found) AS piece, generate_subscripts(found, 1) AS i
    FROM (
        SELECT note_id,
               string_split(regexp_replace(note_text, '([.!?])[[:space:]\xa0]', '\1' || chr(10), 'g'), chr(10)) AS found
        FROM note
    )
), placed AS (
    SELECT note_id, i,
           sum(length(piece) + 1) OVER (PARTITION BY note_id ORDER BY i) - 1
               - length(regexp_replace(piece, '^[[:space:]\xa0]+', '')) AS start,
           regexp_replace(piece, '^[[:space:]\xa0]+|[[:space:]\xa0]+$', '', 'g') AS sentence
    FROM pieces
)
SELECT note_id, (row_number() OVER (PARTITION BY note_id ORDER BY i) - 1)::INT AS sentence_index,
       start::INT AS start, (start + length(sentence))::INT AS "end", sentence
FROM placed
WHERE sentence <> ''
