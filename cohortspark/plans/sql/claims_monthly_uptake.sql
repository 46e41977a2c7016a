-- New patients per month and cancer type.
-- uses: claims_cohort
WITH patients AS (
    SELECT coalesce(cancer, 'other') AS cancer, date_trunc('month', exe_soi_dtd)::DATE AS entered
    FROM claims_cohort WHERE exe_soi_dtd IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(entered), max(entered), INTERVAL 1 MONTH))::DATE AS month_start FROM patients
)
SELECT cancer, month_start, count(*) FILTER (entered = month_start) AS n_new,
       count(*) FILTER (date_diff('month', entered, month_start) BETWEEN 0 AND 11) AS n_last_12_months,
       count(*) FILTER (entered <= month_start) AS n_cumulative
FROM patients JOIN months ON true GROUP BY cancer, month_start
