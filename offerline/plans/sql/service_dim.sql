-- The distinct service rows.
-- uses: clean_listings
SELECT DISTINCT service_id, service_title, service_desc FROM clean_listings
