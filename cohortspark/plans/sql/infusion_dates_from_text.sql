-- The infusion date that most notes give, against the coded one.
-- uses: affirmed_mentions infusion_codes
WITH votes AS (
    SELECT person_id, ent_date AS text_date, count(DISTINCT note_id) AS n_votes,
           count(*) OVER (PARTITION BY person_id) AS n_dates
    FROM affirmed_mentions WHERE label = 'injection' AND ent_date IS NOT NULL GROUP BY person_id, ent_date
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n_votes DESC, ent_date) = 1
)
SELECT *, (text_date - coded_date)::INT AS gap_days
FROM votes
LEFT JOIN (SELECT person_id, min(procedure_datetime)::DATE AS coded_date FROM infusion_codes GROUP BY ALL) USING (person_id)
