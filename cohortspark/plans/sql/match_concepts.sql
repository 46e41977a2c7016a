-- All matches of every concept.
-- uses: normalize_notes concept_patterns
WITH searched AS (
    SELECT note_id, label, string_split(regexp_replace(norm_text, pattern, chr(13) || '\0' || chr(13), 'g'), chr(13)) AS found
    FROM normalize_notes JOIN concept_patterns ON regexp_matches(norm_text, keyword)
), placed AS (
    SELECT *, sum(size) OVER (PARTITION BY note_id, label ORDER BY i) AS stop
    FROM (SELECT note_id, label, length(unnest(found)) AS size, generate_subscripts(found, 1) AS i FROM searched)
)
SELECT note_id, label, (stop - size)::INT AS start, stop::INT AS "end",
       substr(note_text, start + 1, size) AS lexical_variant
FROM placed JOIN note USING (note_id)
WHERE i % 2 = 0
