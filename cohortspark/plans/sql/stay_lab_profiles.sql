-- Results per stay, test and unit.
-- uses: lab_results
SELECT visit_occurrence_id, test, unit, count(*) AS n_results, min(value_as_number) AS min_value,
       max(value_as_number) AS max_value, avg(value_as_number) AS mean_value,
       first(value_as_number ORDER BY measurement_datetime, measurement_id) AS earliest_value,
       last(value_as_number ORDER BY measurement_datetime, measurement_id) AS latest_value
FROM lab_results WHERE visit_occurrence_id IS NOT NULL AND measurement_datetime IS NOT NULL GROUP BY ALL
