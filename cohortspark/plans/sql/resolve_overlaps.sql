-- The matches that remain when the longest are taken first.
-- uses: match_concepts
SELECT note_id, unnest(list_reduce(
           list([{start: start, "end": "end", label: label, lexical_variant: lexical_variant}]
                ORDER BY "end" - start DESC, start, label),
           lambda kept, next: if(
               len(list_filter(kept, lambda k: k.start < next[1]."end" AND next[1].start < k."end")) = 0,
               kept || next, kept)), recursive := true)
FROM match_concepts
GROUP BY note_id
