-- The distinct route rows.
-- uses: clean_listings
SELECT DISTINCT shipping_id, shippingfrom, shippingto FROM clean_listings
