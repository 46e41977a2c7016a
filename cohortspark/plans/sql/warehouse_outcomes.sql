-- The outcome sheet of the discharged recipients, with each one's place on their hospital's curve.
-- uses: coded_recipients dictionary_mentions patient_followup
WITH palliative AS (
    SELECT person_id, min(note_datetime) AS begun
    FROM dictionary_mentions JOIN note USING (note_id, person_id) JOIN coded_recipients USING (person_id)
    WHERE label = 'palliative_care' AND NOT (negation OR hypothesis OR family)
      AND note_datetime BETWEEN infusion_datetime AND TIMESTAMP '2024-12-31'
    GROUP BY person_id
), sheet AS (
    SELECT p.*, r.care_site_id, v.visit_end_datetime::DATE AS discharge_date,
           coalesce(p.death_datetime::DATE - discharge_date, 0)::DOUBLE AS fail_death_dtsort,
           coalesce(begun::DATE - discharge_date, 0)::DOUBLE AS fail_soin_palliatif_dtsort,
           (latest_news::DATE - discharge_date)::DOUBLE AS followup,
           coalesce(least(nullif(fail_death_dtsort, 0), nullif(fail_soin_palliatif_dtsort, 0)), followup) AS "time",
           fail_death_dtsort <> 0 OR fail_soin_palliatif_dtsort <> 0 AS event
    FROM coded_recipients r JOIN person p USING (person_id) JOIN patient_followup USING (person_id)
    LEFT JOIN palliative USING (person_id) JOIN visit v ON v.visit_occurrence_id = r.visit_occurrence_id
    WHERE v.visit_end_datetime <= TIMESTAMP '2024-12-31'
), counts AS (
    SELECT care_site_id, "time", sum(count(*)) OVER (PARTITION BY care_site_id ORDER BY "time" DESC) AS n,
           count(*) FILTER (event) AS d
    FROM sheet WHERE "time" IS NOT NULL GROUP BY care_site_id, "time"
), curves AS (
    SELECT care_site_id, "time", product(1 - d / n) OVER so_far AS survival,
           sum(d / nullif(n * (n - d), 0)) OVER so_far AS greenwood
    FROM counts WINDOW so_far AS (PARTITION BY care_site_id ORDER BY "time")
), widths AS (
    SELECT *, CASE WHEN survival IN (0, 1) THEN 0 ELSE 1.959964 * sqrt(greenwood) / abs(ln(survival)) END AS k FROM curves
)
SELECT sheet.*, survival, survival ^ exp(k) AS ci_lower, survival ^ exp(-k) AS ci_upper
FROM sheet LEFT JOIN widths USING (care_site_id, "time")
