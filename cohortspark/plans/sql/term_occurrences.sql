-- Every whole-word occurrence of a lexicon term within a sentence, tried at each character.
-- uses: normalize_notes note_sentences terms
WITH sentences AS MATERIALIZED (
    SELECT note_id, start AS sentence_start, ' ' || substr(norm_text, start + 1, "end" - start) || ' ' AS padded
    FROM note_sentences JOIN normalize_notes USING (note_id)
), tried AS (
    SELECT *, unnest(range(length(padded))) AS place
    FROM sentences JOIN terms ON contains(padded, term)
    WHERE term_kind NOT IN ('heading', 'drug')
)
SELECT note_id, sentence_start, term_kind, term_label,
       (sentence_start + place)::INT AS start, (start + length(term))::INT AS "end"
FROM tried
WHERE substr(padded, place + 2, length(term)) = term
  AND NOT regexp_matches(substr(padded, place + 1, 1) || substr(padded, place + 2 + length(term), 1), '[\pL0-9]')
