-- Every date expression, tried at each token of each sentence and kept from left to right.
-- uses: normalize_notes note_sentences note_tokens
WITH sentences AS (
    SELECT note_id, start, "end", ' ' || substr(norm_text, start + 1, "end" - start) || ' ' AS padded
    FROM note_sentences JOIN normalize_notes USING (note_id)
), tried AS MATERIALIZED (
    SELECT t.note_id, t.start,
           regexp_extract(
               substr(padded, t.start - s.start + 1, 24),
               replace(replace(
                   '^[^\pL0-9](\d\d?[/.-]\d\d?[/.-]YEAR|YEAR-\d\d?-\d\d?|(?:1er|\d\d?) MONTH YEAR|(?:1er|\d\d?) MONTH'
                   || '|MONTH YEAR|\d\d?/YEAR|hier|aujourd''hui|demain'
                   || '|(?:il y a|dans) \d{1,3} (?:jours?|semaines?|mois|ans?))[^\pL0-9]',
                   'YEAR', '(?:19|20)\d\d'),
                   'MONTH', '(?:janvier|fevrier|mars|avril|mai|juin|juillet|aout|septembre|octobre|novembre|decembre)'),
               1) AS written
    FROM note_tokens t ASOF JOIN sentences s ON t.note_id = s.note_id AND t.start >= s.start
    WHERE written <> ''
), kept AS (
    SELECT note_id, unnest(list_reduce(
               list([[start, start + length(written)]] ORDER BY start),
               lambda so_far, next: if(next[1][1] >= so_far[-1][2], so_far || next, so_far)))[1] AS start
    FROM tried GROUP BY note_id
), parsed AS (
    SELECT note_id, start, written, note_date, substr(note_text, start + 1, length(written)) AS date_text,
           list_transform(regexp_extract_all(written, '\d+'), lambda digits: digits::INT) AS n,
           list_position(
               ['janvier', 'fevrier', 'mars', 'avril', 'mai', 'juin', 'juillet', 'aout', 'septembre', 'octobre',
                'novembre', 'decembre'], regexp_extract(written, '[a-z]{3,}')) AS named,
           if(written LIKE 'dans %', n[1], -n[1]) AS shift,
           CASE WHEN named IS NOT NULL AND len(n) = 2 THEN [n[2], named, n[1]]
                WHEN named IS NOT NULL AND n[1] >= 1900 THEN [n[1], named, 15]
                WHEN named IS NOT NULL THEN [year(note_date), named, n[1]]
                WHEN len(n) = 2 THEN [n[2], n[1], 15]
                WHEN n[1] >= 1900 THEN n
                ELSE list_reverse(n) END AS ymd
    FROM tried JOIN kept USING (note_id, start) JOIN note USING (note_id)
)
SELECT note_id, start::INT AS start, (start + length(written))::INT AS "end", date_text,
       CASE WHEN written = 'hier' THEN note_date - 1
            WHEN written = 'aujourd''hui' THEN note_date
            WHEN written = 'demain' THEN note_date + 1
            WHEN written SIMILAR TO '.* jours?' THEN note_date + shift
            WHEN written SIMILAR TO '.* semaines?' THEN note_date + 7 * shift
            WHEN written SIMILAR TO '.* mois' THEN (note_date + to_months(shift))::DATE
            WHEN written SIMILAR TO '.* ans?' THEN (note_date + to_years(shift))::DATE
            ELSE try_cast(ymd[1] || '-' || ymd[2] || '-' || ymd[3] AS DATE) END AS resolved_date,
       if(resolved_date IS NULL, 'error', 'ok') AS date_status
FROM parsed
