-- The dates of the steps before each infusion.
-- uses: affirmed_mentions coded_recipients
WITH chosen AS (
    SELECT person_id, label, ent_date
    FROM affirmed_mentions JOIN coded_recipients USING (person_id)
    WHERE infusion_datetime::DATE - ent_date BETWEEN 0 AND 180 GROUP BY person_id, label, ent_date
    QUALIFY row_number() OVER (PARTITION BY person_id, label ORDER BY count(DISTINCT note_id) DESC, ent_date) = 1
)
SELECT person_id, care_site_id, max(ent_date) FILTER (label = 'apherese') AS apheresis_date,
       max(ent_date) FILTER (label = 'bridge') AS bridge_date,
       max(ent_date) FILTER (label = 'lymphodepletion') AS lymphodepletion_date,
       infusion_datetime::DATE AS infusion_date, (infusion_date - apheresis_date)::INT AS wait_days,
       (apheresis_date > bridge_date OR apheresis_date > lymphodepletion_date OR bridge_date > lymphodepletion_date)
           IS NOT TRUE AS in_order
FROM coded_recipients LEFT JOIN chosen USING (person_id) GROUP BY person_id, care_site_id, infusion_datetime
