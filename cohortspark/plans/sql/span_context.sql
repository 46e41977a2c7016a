-- Every mention with its sentence and section.
-- uses: placed_matches
SELECT note_id, start, "end", label, sentence_start, sentence, ent_section FROM placed_matches WHERE survives
