-- Every date in the sentence of every mention, with the distance between their token ranges.
-- uses: placed_matches note_dates note_tokens
WITH mentions AS (
    SELECT m.*, min(token_index) AS a, max(token_index) + 1 AS b
    FROM placed_matches m JOIN note_tokens t ON t.note_id = m.note_id AND t.start < m."end" AND m.start < t."end"
    WHERE survives GROUP BY ALL
), dates AS (
    SELECT e.*, min(token_index) AS c, max(token_index) + 1 AS d
    FROM note_dates e JOIN note_tokens t ON t.note_id = e.note_id AND t.start < e."end" AND e.start < t."end"
    GROUP BY ALL
)
SELECT m.note_id, m.start, m."end", label, e.start AS date_start, least(abs(c - b), abs(a - d)) AS token_distance,
       resolved_date, date_status
FROM mentions m JOIN dates e ON e.note_id = m.note_id AND e.start >= sentence_start AND e.start < sentence_end
