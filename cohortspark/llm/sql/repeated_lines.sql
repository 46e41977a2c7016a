WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS unit FROM split),
located AS (
  SELECT *, sum(length(line) + 1) OVER (PARTITION BY doc_id ORDER BY unit) - length(line) - 1 AS start,
         trim(regexp_replace(lower(line), '[^\pL\pM\pN]+', ' ', 'g')) AS words
  FROM lines),
ranked AS (
  SELECT *, row_number() OVER same > 1 AS is_repeat,
         first(doc_id) OVER same AS kept_doc_id, first(start) OVER same AS kept_start
  FROM located WHERE words <> '' WINDOW same AS (PARTITION BY words ORDER BY doc_id, unit)),
passages AS (SELECT *, count_if(NOT is_repeat) OVER (PARTITION BY doc_id ORDER BY unit) AS passage FROM ranked)
SELECT doc_id, start::INT AS start, (start + length(line))::INT AS "end", unit::INT AS unit,
       kept_doc_id, kept_start::INT AS kept_start
FROM passages WHERE is_repeat
QUALIFY sum(len(string_split(words, ' '))) OVER (PARTITION BY doc_id, passage) >= 5
