-- The mentions of the notes that no other note replaces.
-- uses: resolve_overlaps
SELECT note_id, person_id, start, "end", label, lexical_variant,
       CASE WHEN year(insert_datetime) < 2023 THEN 1 WHEN year(insert_datetime) < 2025 THEN 2 ELSE 3 END AS load_number
FROM resolve_overlaps m JOIN note USING (note_id)
WHERE NOT EXISTS (FROM note correction WHERE correction.replaces_note_id = m.note_id AND correction.note_id <> m.note_id)
