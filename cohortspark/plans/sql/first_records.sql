-- Each person's earliest record of each source up to the cutoff.
-- uses: records
SELECT person_id, source, record_id, begun AS record_datetime, visit_occurrence_id, record_kind
FROM records WHERE begun <= TIMESTAMP '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY person_id, source ORDER BY begun, record_id) = 1
