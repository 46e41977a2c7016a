-- Patients by source.
-- uses: claims_cohort
SELECT (SELECT count(*) FROM (SELECT DISTINCT ben_nir_psa FROM ccam_claims)) AS ccam_patients,
       (SELECT count(*) FROM (SELECT DISTINCT nir_ano_17 FROM ucd_claims)) AS ucd_patients,
       count(*) AS all_patients, count(cancer) AS categorized_patients
FROM claims_cohort
