-- The cumulative incidence of each kind of first event.
-- uses: site_subjects site_survival_curves
WITH events AS (
    SELECT lib_hop, "time", count(*) FILTER (first_event_name = 'fail_death_dtsort') AS n_deaths,
           count(*) - n_deaths AS n_palliative
    FROM site_subjects WHERE event GROUP BY lib_hop, "time"
), curves AS (
    SELECT *, lag(survival, 1, 1) OVER (PARTITION BY lib_hop ORDER BY "time") AS free FROM site_survival_curves
)
SELECT lib_hop, "time", n_at_risk, n_deaths, n_palliative, sum(free * n_deaths / n_at_risk) OVER so_far AS incidence_death,
       sum(free * n_palliative / n_at_risk) OVER so_far AS incidence_palliative
FROM events JOIN curves USING (lib_hop, "time")
WINDOW so_far AS (PARTITION BY lib_hop ORDER BY "time")
