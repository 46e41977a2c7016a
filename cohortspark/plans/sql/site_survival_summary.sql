-- The figures read from each curve.
-- uses: site_survival_curves
WITH steps AS (
    SELECT *, least(greatest("time", 0), 730.5) AS opens,
           least(greatest(lead("time", 1, 730.5) OVER (PARTITION BY lib_hop ORDER BY "time"), 0), 730.5) AS closes
    FROM site_survival_curves
)
SELECT lib_hop, sum(n_events + n_censored)::BIGINT AS n_subjects, sum(n_events)::BIGINT AS n_events,
       min("time") FILTER (survival <= 0.5 + 1e-9) AS median_days, min("time") FILTER (ci_lower <= 0.5 + 1e-9) AS median_lower,
       min("time") FILTER (ci_upper <= 0.5 + 1e-9) AS median_upper,
       coalesce(arg_max(survival, "time") FILTER ("time" <= 365.25), 1) AS survival_1y,
       coalesce(arg_max(survival, "time") FILTER ("time" <= 730.5), 1) AS survival_2y,
       min(opens) + sum(survival * (closes - opens)) AS restricted_mean_days
FROM steps GROUP BY lib_hop
