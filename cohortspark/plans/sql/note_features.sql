-- The features of every note with a mention.
-- uses: match_features
SELECT note_id, visit_occurrence_id, bool_or(COLUMNS(* EXCLUDE (note_id, visit_occurrence_id, start, survives)))
FROM match_features WHERE survives GROUP BY note_id, visit_occurrence_id
