-- The 200 words that most often share a sentence with the start of a product.
-- uses: normalize_notes note_sentences product_patterns
WITH sentences AS (
    SELECT person_id, substr(norm_text, start + 1, "end" - start) AS sentence,
           substr(norm_text, start + 1, "end" - start + 100) AS with_sequel
    FROM note_sentences JOIN normalize_notes USING (note_id) JOIN note USING (note_id)
), words AS (
    SELECT person_id, unnest(list_distinct(regexp_extract_all(sentence, '\pL{4,}'))) AS word,
           strpos(regexp_replace(with_sequel, (SELECT product FROM product_patterns), chr(13)), chr(13))
               BETWEEN 1 AND length(sentence) AS has_product
    FROM sentences
), counts AS (
    SELECT word, count(*) FILTER (has_product) AS n_sentences,
           count(DISTINCT person_id) FILTER (has_product) AS n_patients, count(*) AS n_all_sentences
    FROM words GROUP BY word HAVING n_sentences > 0
)
SELECT row_number() OVER (ORDER BY n_sentences DESC, word)::INT AS rank, * FROM counts QUALIFY rank <= 200
