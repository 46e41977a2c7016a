-- Each patient's first claim.
-- uses: interpreted_claims
SELECT nir_ano_17, * EXCLUDE nir_ano_17 FROM interpreted_claims
QUALIFY row_number() OVER (PARTITION BY nir_ano_17 ORDER BY exe_soi_dtd NULLS LAST, source, claim_id) = 1
