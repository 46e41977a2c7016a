-- The last result of each test in the 720 hours up to the infusion.
-- uses: lab_results coded_recipients
SELECT person_id, test, measurement_id, measurement_datetime, value_as_number, unit,
       (infusion_datetime::DATE - measurement_datetime::DATE)::INT AS days_before
FROM lab_results JOIN coded_recipients USING (person_id)
WHERE measurement_datetime BETWEEN infusion_datetime - INTERVAL 720 HOUR AND infusion_datetime
QUALIFY row_number() OVER (PARTITION BY person_id, test ORDER BY measurement_datetime DESC, measurement_id) = 1
