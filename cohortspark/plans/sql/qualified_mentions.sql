-- Every mention with its note's attributes, its sentence and four qualifiers.
-- uses: placed_matches mention_qualifiers
SELECT person_id, visit_occurrence_id, note_id, note_class_source_value, note_title, note_datetime, care_site_id,
       start, "end", label, lexical_variant, sentence, negation, history, hypothesis, family
FROM placed_matches JOIN mention_qualifiers USING (note_id, start, "end", label) JOIN note USING (note_id)
