-- The two-by-two table of each feature against the label. A blank stay keeps every feature listed.
-- uses: stay_screening_matrix procedure_labels
WITH features AS (
    FROM (FROM stay_screening_matrix UNION ALL BY NAME SELECT NULL AS visit_occurrence_id)
    UNPIVOT INCLUDE NULLS (present FOR feature IN (COLUMNS(* EXCLUDE visit_occurrence_id)))
)
SELECT feature, count(*) FILTER (present AND label) AS tp, count(*) FILTER (present AND NOT label) AS fp,
       count(*) FILTER (NOT present AND label) AS fn, count(*) FILTER (NOT present AND NOT label) AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS ppv,
       (tp + 0.5e0) * (tn + 0.5e0) / ((fp + 0.5e0) * (fn + 0.5e0)) AS odds_ratio
FROM features LEFT JOIN procedure_labels USING (visit_occurrence_id)
GROUP BY feature
