-- The features of every stay with a mention.
-- uses: note_features
SELECT visit_occurrence_id, bool_or(COLUMNS(* EXCLUDE (note_id, visit_occurrence_id)))
FROM note_features WHERE visit_occurrence_id IS NOT NULL GROUP BY visit_occurrence_id
