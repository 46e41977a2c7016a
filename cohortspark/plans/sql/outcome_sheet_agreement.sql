-- Each hospital's patients by where their death is recorded, with Cohen's kappa.
WITH patients AS (
    SELECT lib_hop, coalesce(bool_or(isfinite(fail_death_dtsort) AND fail_death_dtsort <> 0), false) AS sheet,
           (SELECT death_datetime IS NOT NULL FROM person WHERE person.person_id = o.person_id) AS warehouse
    FROM outcomes o GROUP BY lib_hop, person_id
), sites AS (
    SELECT lib_hop, count(*) - count(warehouse) AS n_unknown_patients, count(*) FILTER (sheet AND warehouse) AS n_both,
           count(*) FILTER (sheet AND NOT warehouse) AS n_sheet_only,
           count(*) FILTER (warehouse AND NOT sheet) AS n_warehouse_only,
           count(*) FILTER (NOT sheet AND NOT warehouse) AS n_neither, avg((sheet = warehouse)::INT) AS observed,
           avg(sheet::INT) FILTER (warehouse IS NOT NULL) AS p, avg(warehouse::INT) AS q, p * q + (1 - p) * (1 - q) AS chance
    FROM patients GROUP BY lib_hop
)
SELECT * EXCLUDE (observed, p, q, chance), (observed - chance) / nullif(1 - chance, 0) AS kappa FROM sites
