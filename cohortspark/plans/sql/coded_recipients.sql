-- Every patient's first coded infusion by the cutoff.
-- uses: infusion_codes
WITH firsts AS (
    FROM infusion_codes WHERE procedure_datetime <= TIMESTAMP '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY procedure_datetime, procedure_occurrence_id) = 1
)
SELECT f.person_id, procedure_datetime AS infusion_datetime, f.visit_occurrence_id, care_site_id,
       CASE WHEN visit_end_datetime >= visit_start_datetime
            THEN visit_end_datetime::DATE - visit_start_datetime::DATE END::INT AS stay_days,
       (year(procedure_datetime) - year_of_birth)::INT AS age, gender_source_value, death_datetime
FROM firsts f LEFT JOIN visit USING (visit_occurrence_id) LEFT JOIN person p ON p.person_id = f.person_id
