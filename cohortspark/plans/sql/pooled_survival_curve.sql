-- The Kaplan-Meier curve of all patients, each once, with its log-log band.
-- uses: site_subjects
WITH patients AS (
    FROM site_subjects QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY event DESC, if(event, "time", -"time")) = 1
), counts AS (
    SELECT "time", sum(count(*)) OVER (ORDER BY "time" DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (event) AS n_events, count(*) FILTER (NOT event) AS n_censored
    FROM patients GROUP BY "time"
), curve AS (
    SELECT *, product(1 - n_events / n_at_risk) OVER so_far AS survival,
           sum(n_events / nullif(n_at_risk * (n_at_risk - n_events), 0)) OVER so_far AS greenwood
    FROM counts WINDOW so_far AS (ORDER BY "time")
), widths AS (
    SELECT *, CASE WHEN survival IN (0, 1) THEN 0 ELSE 1.959964 * sqrt(greenwood) / abs(ln(survival)) END AS k FROM curve
)
SELECT * EXCLUDE (greenwood, k), survival ^ exp(k) AS ci_lower, survival ^ exp(-k) AS ci_upper, n_censored > 0 AS censor_mark
FROM widths
