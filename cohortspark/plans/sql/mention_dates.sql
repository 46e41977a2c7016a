-- The nearest candidate date of every mention.
-- uses: resolve_overlaps candidate_dates
WITH nearest AS (
    SELECT *, count(*) OVER (PARTITION BY note_id, start) AS n
    FROM candidate_dates
    QUALIFY row_number() OVER (PARTITION BY note_id, start ORDER BY token_distance, date_start) = 1
)
SELECT note_id, start, m."end", m.label, coalesce(n, 0)::INT AS n_candidates, date_start, token_distance,
       resolved_date AS ent_date, coalesce(date_status, 'none') AS date_status
FROM resolve_overlaps m LEFT JOIN nearest USING (note_id, start)
