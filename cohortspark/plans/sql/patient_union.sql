-- Each patient of either extract, and how the two agree on them.
-- uses: interpreted_claims
WITH patients AS (
    SELECT nir_ano_17, min(source) AS one, max(source) AS other,
           min(exe_soi_dtd) FILTER (source = 'ccam') AS ccam, min(exe_soi_dtd) FILTER (source = 'ucd') AS ucd
    FROM interpreted_claims GROUP BY nir_ano_17
)
SELECT nir_ano_17, year(least(ccam, ucd))::INT AS first_year,
       CASE WHEN one = other THEN one || '_only' WHEN ccam = ucd THEN 'same_day' WHEN ccam < ucd THEN 'ccam_first'
            WHEN ucd < ccam THEN 'ucd_first' ELSE 'undated' END AS agreement,
       abs(ccam - ucd)::INT AS gap_days
FROM patients
