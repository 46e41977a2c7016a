-- Failing rows per table and check.
-- uses: records
WITH every_row AS (
    SELECT source AS table_name, record_id, person_id, visit_occurrence_id AS stay, begun, ended FROM records
    UNION ALL
    SELECT 'procedure_occurrence', procedure_occurrence_id, person_id, visit_occurrence_id, procedure_datetime, NULL
    FROM procedure_occurrence
), tallies AS (
    SELECT table_name, count(record_id) AS n_rows, n_rows - count(DISTINCT record_id) AS repeated_id,
           n_rows - count(p.person_id) AS unknown_person, count(stay) - count(v.visit_occurrence_id) AS unknown_stay,
           n_rows - count(begun) AS missing_time, count(*) FILTER (begun > TIMESTAMP '2024-12-31') AS after_cutoff,
           count(*) FILTER (begun::DATE > death_datetime::DATE) AS after_death,
           CASE WHEN table_name = 'visit' THEN count(*) FILTER (ended < begun) END AS ends_before_start
    FROM (SELECT unnest(['visit', 'note', 'measurement', 'procedure_occurrence']) AS table_name)
    LEFT JOIN every_row r USING (table_name)
    LEFT JOIN person p ON p.person_id = r.person_id
    LEFT JOIN visit v ON v.visit_occurrence_id = stay
    GROUP BY table_name
)
SELECT table_name, check_name, n_rows, n_failed
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed)
