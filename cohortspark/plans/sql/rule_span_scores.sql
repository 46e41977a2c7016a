-- The concept rules against the gold spans of the test texts.
-- uses: standoff_spans concept_patterns
WITH documents AS (
    SELECT file_path[:-5] AS doc_id,
           translate(lower(replace(file_text, 'İ', 'i')), 'àâäçéèêëîïôöùûüÿ‘’“”' || chr(160) || chr(13),
                     'aaaceeeeiioouuuy''''""  ') AS norm_text
    FROM standoff_files WHERE file_path LIKE 'test/%.txt'
), searched AS (
    SELECT doc_id, label, string_split(regexp_replace(norm_text, pattern, chr(13) || '\0' || chr(13), 'g'), chr(13)) AS found
    FROM documents JOIN concept_patterns ON regexp_matches(norm_text, keyword)
), placed AS (
    SELECT *, sum(size) OVER (PARTITION BY doc_id, label ORDER BY i) AS stop
    FROM (SELECT doc_id, label, length(unnest(found)) AS size, generate_subscripts(found, 1) AS i FROM searched)
), predicted AS (
    SELECT doc_id, true AS found, unnest(list_reduce(
               list([{start: stop - size, "end": stop, label: label}] ORDER BY size DESC, stop, label),
               lambda kept, next: if(
                   len(list_filter(kept, lambda k: k.start < next[1]."end" AND next[1].start < k."end")) = 0,
                   kept || next, kept)), recursive := true)
    FROM placed WHERE i % 2 = 0 GROUP BY doc_id
), compared AS (
    SELECT label, found, gold
    FROM predicted
    FULL JOIN (SELECT *, true AS gold FROM standoff_spans WHERE corpus = 'test' AND label IS NOT NULL)
    USING (doc_id, start, "end", label)
)
SELECT label, count(*) FILTER (found AND gold) AS tp, count(found) - tp AS fp, count(gold) - tp AS fn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM compared GROUP BY ROLLUP (label)
