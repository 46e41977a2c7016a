WITH split AS (
  -- A piece is what precedes a word, the word, and the punctuation on it.
  SELECT doc_id, regexp_extract_all(text,
    '[^\pL\pM\pN]*(?:(?:[^\PL\x{3000}-\x{9FFF}]|[^\PM\x{3000}-\x{9FFF}]|[^\PN\x{3000}-\x{9FFF}])+'
    || '|[\pL\pM\pN])[^\pL\pM\pN\x00-\x20]*') AS pieces
  FROM documents),
pieces AS (SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS unit FROM split),
words AS (
  SELECT doc_id, unit, lower(regexp_extract(piece, '[\pL\pM\pN]+')) AS word,
         length(regexp_replace(piece, '^[^\pL\pM\pN]+', '')) AS extent,
         sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY unit) AS stop
  FROM pieces),
windows AS (
  SELECT doc_id, unit, stop - extent AS start, max(stop) OVER fifty AS stop,
         string_agg(word, ' ') OVER fifty AS content
  FROM words WINDOW fifty AS (PARTITION BY doc_id ORDER BY unit ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
  QUALIFY count(*) OVER fifty = 50),
repeats AS (
  SELECT doc_id, unit, start, stop, first(doc_id) OVER same AS kept_doc_id, first(start) OVER same AS kept_start
  FROM windows WINDOW same AS (PARTITION BY content ORDER BY doc_id, unit)
  QUALIFY row_number() OVER same > 1),
gaps AS (SELECT *, unit > lag(unit, 1, -51) OVER (PARTITION BY doc_id ORDER BY unit) + 50 AS opens FROM repeats),
passages AS (SELECT *, count_if(opens) OVER (PARTITION BY doc_id ORDER BY unit) AS passage FROM gaps)
SELECT doc_id, min(start)::INT AS start, max(stop)::INT AS "end", min(unit)::INT AS unit,
       arg_min(kept_doc_id, unit) AS kept_doc_id, arg_min(kept_start, unit)::INT AS kept_start
FROM passages GROUP BY doc_id, passage
