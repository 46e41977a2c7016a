-- Mentions by label and section.
-- uses: dated_mentions
SELECT label, ent_section, count(*) AS n_mentions, count(DISTINCT note_id) AS n_notes,
       count(DISTINCT person_id) AS n_patients, count(*) FILTER (negation) AS n_negated,
       count(*) FILTER (hypothesis) AS n_hypothetical, count(*) FILTER (family) AS n_family,
       count(*) FILTER (date_status = 'ok') AS n_dated, count(*) FILTER (date_status = 'error') AS n_date_errors
FROM dated_mentions GROUP BY label, ent_section
