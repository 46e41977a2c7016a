-- The patients, and the coded ones, at each stage of evidence.
-- uses: normalize_notes product_patterns dated_mentions affirmed_mentions infusion_codes
WITH reached AS (
    SELECT 1 AS stage, person_id FROM note
    UNION SELECT 2, person_id FROM note JOIN normalize_notes USING (note_id)
          WHERE regexp_matches(norm_text, (SELECT product FROM product_patterns))
    UNION SELECT 3, person_id FROM dated_mentions WHERE label = 'injection'
    UNION SELECT 4, person_id FROM affirmed_mentions WHERE label = 'injection'
    UNION SELECT 5, person_id FROM affirmed_mentions WHERE label = 'injection' AND ent_date IS NOT NULL
)
SELECT stage, stage_name, count(reached.person_id) AS n_patients, count(coded.person_id) AS n_coded,
       n_coded / nullif(n_patients, 0) AS coded_share
FROM (VALUES (1, 'has_note'), (2, 'names_product'), (3, 'injection'), (4, 'affirmed'), (5, 'dated')) s(stage, stage_name)
LEFT JOIN reached USING (stage)
LEFT JOIN (SELECT DISTINCT person_id FROM infusion_codes) coded ON coded.person_id = reached.person_id
GROUP BY stage, stage_name
