-- The 20 most frequent wordings of each label.
-- uses: resolve_overlaps normalize_notes
WITH wordings AS (
    SELECT label, trim(regexp_replace(substr(norm_text, start + 1, "end" - start), '[[:space:]]+', ' ', 'g'), ' ') AS wording,
           count(*) AS n_mentions, count(DISTINCT person_id) AS n_patients
    FROM resolve_overlaps JOIN normalize_notes USING (note_id) JOIN note USING (note_id)
    GROUP BY ALL
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n_mentions DESC, wording)::INT AS rank,
       wording, n_mentions, n_patients, n_mentions / sum(n_mentions) OVER (PARTITION BY label) AS share
FROM wordings
QUALIFY rank <= 20
