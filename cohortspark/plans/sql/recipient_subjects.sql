-- Each recipient's days from infusion to death or last contact.
-- uses: coded_recipients patient_followup
SELECT person_id, care_site_id, r.death_datetime IS NOT NULL AS died,
       (coalesce(r.death_datetime, latest_news)::DATE - infusion_datetime::DATE)::INT AS time_days
FROM coded_recipients r JOIN patient_followup USING (person_id)
WHERE time_days >= 0
