-- The mentions that are neither denied, hypothetical nor about a relative.
-- uses: dated_mentions
SELECT * FROM dated_mentions WHERE NOT (negation OR hypothesis OR family)
