-- Overall survival after infusion per hospital.
-- uses: recipient_subjects
WITH counts AS (
    SELECT care_site_id, time_days,
           sum(count(*)) OVER (PARTITION BY care_site_id ORDER BY time_days DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (died) AS n_deaths, count(*) FILTER (NOT died) AS n_censored
    FROM recipient_subjects GROUP BY care_site_id, time_days
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY care_site_id ORDER BY time_days) AS survival FROM counts
