-- Quartiles of the recipients' daily means around the infusion.
-- uses: lab_results coded_recipients
WITH daily AS (
    SELECT person_id, test, unit, (measurement_datetime::DATE - infusion_datetime::DATE)::INT AS relative_day,
           avg(value_as_number) AS mean, count(*) AS n
    FROM lab_results JOIN coded_recipients USING (person_id) WHERE relative_day BETWEEN -7 AND 30 GROUP BY ALL
)
SELECT test, unit, relative_day, count(*) AS n_patients, sum(n)::BIGINT AS n_results, quantile_cont(mean, 0.25) AS q1,
       quantile_cont(mean, 0.5) AS median, quantile_cont(mean, 0.75) AS q3
FROM daily GROUP BY ALL
