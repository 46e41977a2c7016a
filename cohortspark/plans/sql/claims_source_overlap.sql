-- Patients by first year and agreement of the sources.
-- uses: patient_union
SELECT first_year, agreement, count(*) AS n_patients, avg(gap_days) AS mean_gap_days FROM patient_union GROUP BY ALL
