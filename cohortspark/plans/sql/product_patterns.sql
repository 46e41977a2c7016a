-- The patterns of a drug name and of any product.
-- uses: terms
WITH names AS (
    SELECT string_agg(regexp_escape(term), '|' ORDER BY length(term) DESC) AS drug
    FROM terms WHERE term_kind = 'drug'
)
SELECT drug, '(?:' || concat_ws('|', 'car[-[:space:]]?t[-[:space:]]?[c[:space:]]', drug) || ')' AS product
FROM names
