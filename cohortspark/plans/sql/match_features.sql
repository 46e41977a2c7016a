-- The screening features that each match sets on its own.
-- uses: placed_matches note_dates
SELECT note_id, visit_occurrence_id, start, survives,
       label = 'apherese' AS apherese, label = 'bilan' AS bilan, label = 'bridge' AS bridge,
       label = 'cancer' AS cancer, label = 'hospitalisation' AS hospitalisation, label = 'injection' AS injection,
       label = 'lymphodepletion' AS lymphodepletion,
       regexp_matches(coalesce(note_title, ''), '(?i)hospit') AS hospit_title,
       regexp_matches(coalesce(note_title, ''), '(?i)hemato') AS hemato_title,
       regexp_matches(coalesce(note_title, ''), '(?i)crh') AS crh_title,
       coalesce(note_class_source_value, '') IN ('CRH-HOSPI', 'CRH-HEMATO', 'CRH-S', 'CRH-J') AS crh_class,
       hospitalisation AND ent_section IS NOT DISTINCT FROM 'motif' AS hospit_in_motif,
       hospitalisation AND ent_section IS NOT DISTINCT FROM 'introduction' AS hospit_in_intro,
       hospitalisation AND ent_section IS NOT DISTINCT FROM 'conclusion' AS hospit_in_ccl,
       injection AND ent_section IS NOT DISTINCT FROM 'J0 CART' AS inject_in_j0,
       injection AND ent_section IS NOT DISTINCT FROM 'evolution' AS inject_in_evol,
       cancer AND ent_section IS NOT DISTINCT FROM 'histoire de la maladie' AS cancer_in_hist,
       injection AND EXISTS (
           FROM note_dates e WHERE e.note_id = m.note_id AND e.start >= sentence_start AND e.start < sentence_end
       ) AS injection_date
FROM placed_matches m JOIN note USING (note_id)
