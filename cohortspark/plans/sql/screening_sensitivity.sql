-- The stays that gain or lose each feature when other mentions are counted. A blank stay keeps every feature listed.
-- uses: match_features mention_qualifiers
WITH features AS (
    FROM (FROM match_features WHERE visit_occurrence_id IS NOT NULL UNION ALL BY NAME SELECT NULL AS note_id)
    UNPIVOT INCLUDE NULLS (present FOR feature IN (COLUMNS(* EXCLUDE (note_id, visit_occurrence_id, start, survives))))
), stays AS (
    SELECT feature, bool_or(present AND survives) IS TRUE AS standard, bool_or(present) IS TRUE AS keep_overlaps,
           bool_or(present AND survives AND NOT (negation OR hypothesis OR family)) IS TRUE AS affirmed_only
    FROM features LEFT JOIN mention_qualifiers USING (note_id, start) GROUP BY visit_occurrence_id, feature
)
SELECT variant, feature, count(*) FILTER (standard) AS n_standard, count(*) FILTER (varied) AS n_variant,
       count(*) FILTER (varied AND NOT standard) AS n_gained, count(*) FILTER (standard AND NOT varied) AS n_lost
FROM (UNPIVOT stays ON keep_overlaps, affirmed_only INTO NAME variant VALUE varied)
GROUP BY variant, feature
