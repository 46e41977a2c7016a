-- Every heading line with the stretch of text that it names.
-- uses: normalize_notes terms
WITH lines AS (
    SELECT note_id, n_chars, unnest(found) AS line, generate_subscripts(found, 1) AS i
    FROM (SELECT note_id, n_chars, string_split(norm_text, chr(10)) AS found FROM normalize_notes)
), placed AS (
    SELECT note_id, n_chars,
           (sum(length(line) + 1) OVER (PARTITION BY note_id ORDER BY i) - length(line) - 1)::INT AS start,
           regexp_replace(split_part(line, ':', 1), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS term
    FROM lines
)
SELECT note_id, (row_number() OVER in_note - 1)::INT AS section_index, section, start,
       coalesce(lead(start) OVER in_note, n_chars) AS "end"
FROM placed
JOIN (SELECT term, min(term_label) AS section FROM terms WHERE term_kind = 'heading' GROUP BY term) USING (term)
WINDOW in_note AS (PARTITION BY note_id ORDER BY start)
