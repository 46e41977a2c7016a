-- The recipients per hospital and overall.
-- uses: coded_recipients
SELECT grouping(care_site_id) = 1 AS is_total, care_site_id, count(*) AS n_patients,
       count(*) FILTER (gender_source_value = 'M') AS n_male, count(death_datetime) AS n_deaths,
       count(*) FILTER (age IS NULL) AS n_age_missing, avg(age) AS age_mean, stddev_samp(age) AS age_sd,
       quantile_cont(stay_days, 0.25) AS stay_q1, quantile_cont(stay_days, 0.5) AS stay_median,
       quantile_cont(stay_days, 0.75) AS stay_q3
FROM coded_recipients GROUP BY ROLLUP (care_site_id)
