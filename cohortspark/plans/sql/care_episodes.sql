-- Hospital stays merged across gaps of at most 24 hours.
WITH stays AS (
    SELECT *, visit_start_datetime AS begun, greatest(visit_start_datetime, visit_end_datetime) AS ended
    FROM visit WHERE visit_source_value IN ('inpatient', 'icu') AND visit_start_datetime IS NOT NULL
), openings AS (
    SELECT DISTINCT person_id, begun AS episode_start
    FROM stays s
    WHERE NOT EXISTS (
        FROM stays earlier
        WHERE earlier.person_id = s.person_id AND earlier.begun < s.begun AND earlier.ended + INTERVAL 24 HOUR >= s.begun)
)
SELECT s.person_id, (row_number() OVER (PARTITION BY s.person_id ORDER BY episode_start) - 1)::INT AS episode_index,
       episode_start, max(ended) AS episode_end, count(*) AS n_stays, count(DISTINCT care_site_id) AS n_sites,
       bool_or(visit_source_value = 'icu') AS any_icu
FROM stays s ASOF JOIN openings o ON s.person_id = o.person_id AND begun >= episode_start
GROUP BY s.person_id, episode_start
