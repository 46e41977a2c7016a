-- Every match with its sentence and section, and whether it survives overlap resolution.
-- uses: match_concepts resolve_overlaps note_sentences note_sections
WITH anchored AS (
    SELECT *, start + length(regexp_extract(lexical_variant, '^[[:space:]\xa0]*')) AS anchor,
           (note_id, start, label) IN (SELECT (note_id, start, label) FROM resolve_overlaps) AS survives
    FROM match_concepts
)
SELECT m.*, s.start AS sentence_start, s."end" AS sentence_end, s.sentence, section AS ent_section
FROM anchored m
JOIN note_sentences s ON s.note_id = m.note_id AND s.start <= anchor AND anchor < s."end"
LEFT JOIN note_sections c ON c.note_id = m.note_id AND c.start <= anchor AND anchor < c."end"
