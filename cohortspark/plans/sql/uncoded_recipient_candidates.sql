-- Patients without a code whose notes describe the infusion day.
-- uses: affirmed_mentions infusion_codes
SELECT person_id, count(DISTINCT note_id) AS n_notes, count(DISTINCT visit_id) AS n_stays,
       first(note_id ORDER BY note_datetime NULLS LAST, note_id) AS first_note_id,
       min(note_datetime) AS first_note_datetime, min(ent_date) AS first_ent_date
FROM affirmed_mentions ANTI JOIN infusion_codes USING (person_id)
WHERE label = 'injection' AND ent_section = 'J0 CART'
GROUP BY person_id
