-- Every screened stay with its training label.
-- uses: resolve_overlaps infusion_codes
WITH stays AS (
    SELECT visit_occurrence_id, min(person_id) AS person_id
    FROM note SEMI JOIN resolve_overlaps USING (note_id)
    WHERE visit_occurrence_id IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT *, person_id IN (SELECT person_id FROM infusion_codes) AS in_training,
           EXISTS (FROM infusion_codes c WHERE c.visit_occurrence_id = stays.visit_occurrence_id) AS coded
    FROM stays
)
SELECT visit_occurrence_id, person_id, in_training, CASE WHEN in_training THEN coded END AS label FROM flagged
