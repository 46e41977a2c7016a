-- Notes and mentions by the year of the note.
-- uses: resolve_overlaps
SELECT year(note_datetime)::INT AS note_year, count(DISTINCT note_id) AS n_notes,
       count(DISTINCT note_id) FILTER (label IS NOT NULL) AS n_notes_with_mentions, count(label) AS n_mentions
FROM note LEFT JOIN resolve_overlaps USING (note_id) GROUP BY note_year
