-- Each claim once, with its parsed date and cancer type.
-- uses: stacked_claims cancer_codes
SELECT DISTINCT c.* REPLACE (try_cast(regexp_extract(exe_soi_dtd, '^\d{4}-\d\d?-\d\d?') AS DATE) AS exe_soi_dtd),
       coalesce(principal.cancer, related.cancer) AS cancer
FROM stacked_claims c
LEFT JOIN cancer_codes principal ON principal.code = dgn_pal
LEFT JOIN cancer_codes related ON related.code = dgn_rel
