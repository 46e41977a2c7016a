-- Affirmed dictionary concepts in the 30 days after infusion, per hospital.
-- uses: coded_recipients dictionary_mentions
WITH patients AS (
    SELECT care_site_id, term_label AS label, (
        SELECT min(note_datetime::DATE - infusion_datetime::DATE)
        FROM dictionary_mentions m JOIN note USING (note_id)
        WHERE m.person_id = r.person_id AND m.label = term_label AND NOT (negation OR hypothesis OR family)
          AND note_datetime::DATE - infusion_datetime::DATE BETWEEN 0 AND 30) AS first_day
    FROM coded_recipients r JOIN (SELECT DISTINCT term_label FROM lexicon WHERE term_kind = 'concept') ON true
)
SELECT care_site_id, label, count(*) AS n_recipients, count(first_day) AS n_affected, n_affected / n_recipients AS share,
       median(first_day)::DOUBLE AS median_days
FROM patients GROUP BY care_site_id, label
