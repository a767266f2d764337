-- The product dimension with each listed item's latest attributes.
-- uses: clean_listings
SELECT itemid, title, available, sku_isbulk
FROM (FROM clean_listings UNION ALL BY NAME FROM wh_product)
WHERE itemid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY row_seq DESC NULLS LAST) = 1
