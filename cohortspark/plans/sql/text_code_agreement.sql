-- Stays by what the text and the codes say, with Cohen's kappa.
-- uses: affirmed_mentions infusion_codes
WITH stays AS (
    SELECT care_site_id,
           EXISTS (FROM affirmed_mentions m
                   WHERE visit_id = v.visit_occurrence_id AND label = 'injection'
                     AND ent_date >= visit_start_datetime::DATE
                     AND (visit_end_datetime IS NULL OR ent_date <= visit_end_datetime::DATE)) AS written,
           EXISTS (FROM infusion_codes c WHERE c.visit_occurrence_id = v.visit_occurrence_id) AS coded
    FROM visit v
), sites AS (
    SELECT care_site_id, count(*) FILTER (written AND coded) AS n_both,
           count(*) FILTER (written AND NOT coded) AS n_text_only, count(*) FILTER (coded AND NOT written) AS n_code_only,
           count(*) FILTER (NOT written AND NOT coded) AS n_neither, avg((written = coded)::INT) AS observed,
           avg(written::INT) * avg(coded::INT) + (1 - avg(written::INT)) * (1 - avg(coded::INT)) AS chance
    FROM stays GROUP BY care_site_id
)
SELECT * EXCLUDE (observed, chance), (observed - chance) / nullif(1 - chance, 0) AS kappa FROM sites
