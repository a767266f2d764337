-- The shipping dimension with each listed route's latest attributes.
-- uses: clean_listings
SELECT shipping_id, shippingfrom, shippingto
FROM (FROM clean_listings UNION ALL BY NAME FROM wh_shipping)
WHERE shipping_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shipping_id ORDER BY row_seq DESC NULLS LAST) = 1
