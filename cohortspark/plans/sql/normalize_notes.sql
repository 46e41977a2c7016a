-- The text that all rules run on.
SELECT note_id,
       translate(lower(replace(note_text, 'İ', 'i')), 'àâäçéèêëîïôöùûüÿ‘’“”' || chr(160) || chr(13),
                 'aaaceeeeiioouuuy''''""  ') AS norm_text,
       length(note_text)::INT AS n_chars
FROM note
