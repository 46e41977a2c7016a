-- A cue acts on a mention unless a clause end on the cue's side of the mention cuts it off.
-- uses: placed_matches term_occurrences
WITH acting AS (
    SELECT m.note_id, m.start, list(cue.term_label) AS cues
    FROM placed_matches m JOIN term_occurrences cue USING (note_id, sentence_start)
    WHERE survives
      AND (cue.term_kind = 'cue_any' OR cue.term_kind = 'cue_before' AND cue."end" <= m.start
           OR cue.term_kind = 'cue_after' AND cue.start >= m."end")
      AND NOT EXISTS (
          FROM term_occurrences cut
          WHERE cut.term_kind = 'clause_end' AND cut.note_id = m.note_id AND cut.sentence_start = m.sentence_start
            AND (cut."end" <= m.start AND cue.start < cut."end" OR cut.start >= m."end" AND cue."end" > cut.start))
    GROUP BY ALL
)
SELECT note_id, start, "end", label,
       coalesce('negation' IN cues, false) AS negation, coalesce('history' IN cues, false) AS history,
       coalesce('hypothesis' IN cues, false) AS hypothesis, coalesce('family' IN cues, false) AS family
FROM placed_matches LEFT JOIN acting USING (note_id, start)
WHERE survives
