-- Occurrences of the lexicon's concepts, left to right per label, with section and qualifiers.
-- uses: term_occurrences note_sections
WITH mentions AS MATERIALIZED (
    SELECT note_id, term_label AS label, unnest(list_reduce(
               list([{start: start, "end": "end", sentence_start: sentence_start}] ORDER BY start, "end" DESC),
               lambda kept, next: if(next[1].start >= kept[-1]."end", kept || next, kept)), recursive := true)
    FROM term_occurrences WHERE term_kind = 'concept' GROUP BY note_id, term_label
), acting AS (
    SELECT m.note_id, m.label, m.start, list(cue.term_label) AS cues
    FROM mentions m JOIN term_occurrences cue USING (note_id, sentence_start)
    WHERE (cue.term_kind = 'cue_any' OR cue.term_kind = 'cue_before' AND cue."end" <= m.start
           OR cue.term_kind = 'cue_after' AND cue.start >= m."end")
      AND NOT EXISTS (
          FROM term_occurrences cut
          WHERE cut.term_kind = 'clause_end' AND cut.note_id = m.note_id AND cut.sentence_start = m.sentence_start
            AND (cut."end" <= m.start AND cue.start < cut."end" OR cut.start >= m."end" AND cue."end" > cut.start))
    GROUP BY ALL
)
SELECT m.note_id, person_id, m.label, m.start, m."end",
       substr(note_text, m.start + 1, m."end" - m.start) AS lexical_variant, section AS ent_section,
       coalesce('negation' IN cues, false) AS negation, coalesce('hypothesis' IN cues, false) AS hypothesis,
       coalesce('family' IN cues, false) AS family
FROM mentions m
LEFT JOIN acting USING (note_id, label, start)
JOIN note USING (note_id)
LEFT JOIN note_sections c ON c.note_id = m.note_id AND c.start <= m.start AND m.start < c."end"
