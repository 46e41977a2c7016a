-- All rows of both extracts.
SELECT 'ccam' AS source, claim_id, ben_nir_psa AS nir_ano_17, exe_soi_dtd, dgn_pal, dgn_rel, procedure_code,
       NULL::VARCHAR AS drug_code, delivery_date
FROM ccam_claims
UNION ALL
SELECT 'ucd', claim_id, nir_ano_17, exe_soi_dtd, dgn_pal, dgn_rel, NULL, drug_code, delivery_date FROM ucd_claims
