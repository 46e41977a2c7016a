-- Visits, notes and results under common names, with the times at which they begin and end.
SELECT person_id, 'visit' AS source, visit_occurrence_id AS record_id, visit_start_datetime AS begun,
       visit_end_datetime AS ended, visit_occurrence_id, visit_source_value AS record_kind
FROM visit
UNION ALL
SELECT person_id, 'note', note_id, note_datetime, note_datetime, visit_occurrence_id, note_class_source_value FROM note
UNION ALL
SELECT person_id, 'measurement', measurement_id, measurement_datetime, measurement_datetime, visit_occurrence_id,
       measurement_source_value
FROM measurement
