-- Overall survival from the first claim.
-- uses: claims_cohort
WITH subjects AS (
    SELECT coalesce(cancer, 'other') AS cancer, coalesce(death <= DATE '2024-12-31', false) AS died,
           (if(died, death, DATE '2024-12-31') - exe_soi_dtd)::INT AS time_days
    FROM claims_cohort
    JOIN (SELECT ben_idt_ano, min(ben_dcd_dte) AS death FROM vital GROUP BY ALL) ON ben_idt_ano = nir_ano_17
    WHERE exe_soi_dtd <= DATE '2024-12-31' AND time_days >= 0
), counts AS (
    SELECT cancer, time_days, sum(count(*)) OVER (PARTITION BY cancer ORDER BY time_days DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (died) AS n_deaths, count(*) FILTER (NOT died) AS n_censored
    FROM subjects GROUP BY cancer, time_days
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY cancer ORDER BY time_days) AS survival FROM counts
