-- Runs of neutrophil counts below 0.5.
-- uses: lab_results
WITH numbered AS (
    SELECT *, row_number() OVER history AS place, lead(measurement_datetime) OVER history AS next_time
    FROM lab_results WHERE test = 'NEUT' AND measurement_datetime IS NOT NULL
    WINDOW history AS (PARTITION BY person_id ORDER BY measurement_datetime, measurement_id)
), low AS (
    SELECT *, place - row_number() OVER (PARTITION BY person_id ORDER BY place) AS run
    FROM numbered WHERE value_as_number < 0.5
)
SELECT person_id, (row_number() OVER (PARTITION BY person_id ORDER BY run) - 1)::INT AS episode_index,
       min(measurement_datetime) AS onset_datetime, count(*) AS n_results, min(value_as_number) AS nadir,
       last(next_time ORDER BY place) AS recovery_datetime,
       (recovery_datetime::DATE - onset_datetime::DATE)::INT AS days_to_recovery
FROM low GROUP BY person_id, run
