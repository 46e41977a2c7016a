-- Each result with a test and a finite value, once.
SELECT DISTINCT measurement_id, person_id, visit_occurrence_id, measurement_datetime,
       measurement_source_value AS test, value_as_number, unit_source_value AS unit
FROM measurement WHERE measurement_source_value IS NOT NULL AND isfinite(value_as_number)
