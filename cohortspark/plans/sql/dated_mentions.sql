-- Every mention with its note's attributes, its date, its section and three qualifiers.
-- uses: placed_matches mention_qualifiers mention_dates
SELECT note_id, person_id, visit_occurrence_id AS visit_id, care_site_name AS care_site, visit_start_date,
       note_class_source_value AS note_class, note_title, note_datetime, start, "end", label, lexical_variant,
       ent_date, date_status, ent_section, negation, hypothesis, family
FROM placed_matches
JOIN mention_qualifiers USING (note_id, start, "end", label)
JOIN mention_dates USING (note_id, start, "end", label)
JOIN note USING (note_id)
