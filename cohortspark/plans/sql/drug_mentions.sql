-- Every occurrence of a drug name.
-- uses: normalize_notes product_patterns
WITH searched AS (
    SELECT note_id, string_split(regexp_replace(
               norm_text, (SELECT drug FROM product_patterns), chr(13) || '\0' || chr(13), 'g'), chr(13)) AS found
    FROM normalize_notes
), placed AS (
    SELECT *, sum(length(drug)) OVER (PARTITION BY note_id ORDER BY i) AS stop
    FROM (SELECT note_id, unnest(found) AS drug, generate_subscripts(found, 1) AS i FROM searched)
)
SELECT note_id, person_id, (stop - length(drug))::INT AS start, stop::INT AS "end", drug,
       substr(note_text, start + 1, length(drug)) AS lexical_variant
FROM placed JOIN note USING (note_id)
WHERE i % 2 = 0
