-- The outcome rows with a hospital and a time.
-- uses: first_event
SELECT * FROM first_event WHERE lib_hop IS NOT NULL AND "time" IS NOT NULL
