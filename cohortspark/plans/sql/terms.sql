-- The normalised, trimmed terms of the lexicon and the drug list.
WITH folded AS (
    SELECT term_kind, term_label,
           translate(lower(replace(term, 'İ', 'i')), 'àâäçéèêëîïôöùûüÿ‘’“”' || chr(160) || chr(13),
                     'aaaceeeeiioouuuy''''""  ') AS folded
    FROM (SELECT term, term_kind, term_label FROM lexicon UNION ALL SELECT drug, 'drug', '' FROM drugs)
)
SELECT DISTINCT term_kind, term_label, regexp_replace(folded, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS term
FROM folded
WHERE term <> ''
