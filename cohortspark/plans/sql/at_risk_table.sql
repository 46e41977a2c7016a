-- Who is at risk at each whole year.
-- uses: site_subjects
SELECT lib_hop, step_year, count(*) FILTER ("time" >= 365.25 * step_year) AS n_risk_start,
       count(*) FILTER ("time" > 365.25 * step_year) AS n_risk_end,
       count(*) FILTER (event AND "time" <= 365.25 * step_year) AS n_events,
       count(*) FILTER (NOT event AND "time" <= 365.25 * step_year) AS n_censored
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS step_year FROM site_subjects) GROUP BY lib_hop, step_year
