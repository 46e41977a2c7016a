-- Each patient's claims by cancer type.
-- uses: interpreted_claims
SELECT nir_ano_17, count(*) AS n_claims, count(*) FILTER (cancer = 'lymphome') AS n_lymphome,
       count(*) FILTER (cancer = 'lal') AS n_lal, count(*) FILTER (cancer = 'myelome') AS n_myelome,
       first(cancer ORDER BY exe_soi_dtd NULLS LAST, source, claim_id) AS first_cancer,
       CASE WHEN count(cancer) = 0 THEN NULL WHEN n_lymphome >= greatest(n_lal, n_myelome) THEN 'lymphome'
            WHEN n_lal >= n_myelome THEN 'lal' ELSE 'myelome' END AS main_cancer,
       count(DISTINCT cancer) > 1 AS conflicting
FROM interpreted_claims GROUP BY nir_ano_17
