-- Every person's first visit, last contact and days between them.
-- uses: first_records last_records
WITH latest AS (
    SELECT person_id, max(record_datetime) FILTER (source = 'visit') AS visit_end_datetime,
           max(record_datetime) FILTER (source = 'note') AS note_datetime,
           max(record_datetime) FILTER (source = 'measurement') AS measurement_datetime
    FROM last_records GROUP BY person_id
)
SELECT person_id, death_datetime, visit_end_datetime, note_datetime, measurement_datetime,
       greatest(death_datetime, visit_end_datetime, note_datetime, measurement_datetime) AS latest_news,
       record_id AS first_visit_occurrence_id, record_datetime AS t0,
       (latest_news::DATE - t0::DATE)::INT AS followup_time_in_days
FROM person LEFT JOIN latest USING (person_id) LEFT JOIN (FROM first_records WHERE source = 'visit') USING (person_id)
