-- The cleaned listings with one load time.
-- uses: clean_listings
SELECT *, '2025-04-28 22:00:00' AS current_datetime FROM clean_listings
