-- The Kaplan-Meier curve of every hospital with its log-log band.
-- uses: site_subjects
WITH counts AS (
    SELECT lib_hop, "time", sum(count(*)) OVER (PARTITION BY lib_hop ORDER BY "time" DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (event) AS n_events, count(*) FILTER (NOT event) AS n_censored
    FROM site_subjects GROUP BY lib_hop, "time"
), curves AS (
    SELECT *, product(1 - n_events / n_at_risk) OVER so_far AS survival,
           sum(n_events / nullif(n_at_risk * (n_at_risk - n_events), 0)) OVER so_far AS greenwood
    FROM counts WINDOW so_far AS (PARTITION BY lib_hop ORDER BY "time")
), widths AS (
    SELECT *, CASE WHEN survival IN (0, 1) THEN 0 ELSE 1.959964 * sqrt(greenwood) / abs(ln(survival)) END AS k FROM curves
)
SELECT * EXCLUDE (greenwood, k), survival ^ exp(k) AS ci_lower, survival ^ exp(-k) AS ci_upper, n_censored > 0 AS censor_mark
FROM widths
