-- Each real person's first claim.
-- uses: interpreted_claims registry_identity_groups
SELECT coalesce(group_id, nir_ano_17) AS patient_id, group_id IS NOT NULL AS in_registry,
       count(DISTINCT nir_ano_17) OVER (PARTITION BY patient_id) AS n_pseudonyms,
       source, claim_id, exe_soi_dtd, cancer, death_date
FROM interpreted_claims LEFT JOIN registry_identity_groups ON identifier = nir_ano_17
WHERE nir_ano_17 <> ''
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY exe_soi_dtd NULLS LAST, source, claim_id) = 1
