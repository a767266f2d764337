-- The service dimension with each listed plan's latest attributes.
-- uses: clean_listings
SELECT service_id, service_title, service_desc
FROM (FROM clean_listings UNION ALL BY NAME FROM wh_service)
WHERE service_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY row_seq DESC NULLS LAST) = 1
