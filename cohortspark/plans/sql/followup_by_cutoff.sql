-- Follow-up at six year ends.
-- uses: records
WITH cutoffs AS (
    SELECT make_date(unnest(range(2019, 2025)), 12, 31) AS cutoff
), patients AS (
    SELECT DISTINCT cutoff, person_id, death_datetime
    FROM person JOIN visit USING (person_id) JOIN cutoffs ON visit_start_datetime <= cutoff::TIMESTAMP
), followed AS (
    SELECT cutoff, person_id, death_datetime,
           greatest(death_datetime, max(ended) FILTER (ended <= cutoff::TIMESTAMP))::DATE AS last_day,
           last_day - (min(begun) FILTER (source = 'visit'))::DATE AS n_days
    FROM patients JOIN records USING (person_id) GROUP BY cutoff, person_id, death_datetime
)
SELECT cutoff, count(person_id) AS n_patients, count(n_days) AS n_followed, coalesce(sum(n_days), 0)::BIGINT AS total_days,
       median(n_days)::DOUBLE AS median_days,
       count(person_id) FILTER (death_datetime IS NULL AND (last_day IS NULL OR cutoff - last_day > 365)) AS n_lost
FROM cutoffs LEFT JOIN followed USING (cutoff) GROUP BY cutoff
