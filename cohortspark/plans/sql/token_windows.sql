-- Windows of 128 tokens with stride 96.
-- uses: note_tokens
WITH windows AS (
    SELECT note_id, n, unnest(range(1 + ceil(greatest(n - 128, 0) / 96)::INT))::INT AS window_index
    FROM (SELECT note_id, count(*) AS n FROM note_tokens GROUP BY note_id)
), sized AS (
    SELECT note_id, window_index, 96 * window_index AS first_token, least(128, n - first_token)::INT AS n_tokens
    FROM windows
)
SELECT w.*, opening.start, closing."end",
       substr(note_text, opening.start + 1, closing."end" - opening.start) AS window_text
FROM sized w
JOIN note_tokens opening ON opening.note_id = w.note_id AND opening.token_index = first_token
JOIN note_tokens closing ON closing.note_id = w.note_id AND closing.token_index = first_token + n_tokens - 1
JOIN note ON note.note_id = w.note_id
