-- The notes that have a mention.
-- uses: match_concepts
SELECT * FROM note SEMI JOIN match_concepts USING (note_id)
