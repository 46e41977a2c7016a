-- The verdict on every note.
SELECT note_id,
       CASE WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
            WHEN note_text IS NULL OR regexp_full_match(note_text, '[[:space:]]*') THEN 'no_text'
            ELSE 'accepted' END AS status,
       coalesce(year(note_datetime), year(note_date))::INT AS note_year, length(note_text)::INT AS n_chars
FROM note
