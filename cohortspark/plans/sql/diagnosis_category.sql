-- Every diagnosis code as written, with its cancer type.
-- uses: interpreted_claims cancer_codes
WITH written AS (
    SELECT code, sum(principal)::BIGINT AS n_principal, sum(1 - principal)::BIGINT AS n_related
    FROM (SELECT dgn_pal AS code, 1 AS principal FROM interpreted_claims UNION ALL SELECT dgn_rel, 0 FROM interpreted_claims)
    WHERE code IS NOT NULL GROUP BY code
)
SELECT w.*, exact.cancer, cleaned.cancer AS cancer_if_cleaned
FROM written w
LEFT JOIN cancer_codes exact ON exact.code = w.code
LEFT JOIN cancer_codes cleaned ON cleaned.code = upper(regexp_replace(w.code, '[[:space:].]', '', 'g'))
