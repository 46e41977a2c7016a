-- Practice per hospital and year.
-- uses: coded_recipients treatment_pathways
WITH patients AS (
    SELECT r.*, bridge_date, wait_days,
           EXISTS (FROM visit v WHERE v.person_id = r.person_id AND visit_source_value = 'icu'
                   AND visit_start_datetime::DATE - infusion_date BETWEEN 0 AND 30) AS icu
    FROM coded_recipients r JOIN treatment_pathways USING (person_id)
)
SELECT care_site_id, year(infusion_datetime)::INT AS infusion_year, count(*) AS n_patients,
       count(bridge_date) / count(*) AS bridge_share, avg(icu::INT) AS icu_share,
       median(wait_days)::DOUBLE AS median_wait_days, median(stay_days)::DOUBLE AS median_stay_days
FROM patients GROUP BY ALL
