-- The seller dimension with each listed seller's latest store title.
-- uses: clean_listings
SELECT seller_sellerid, seller_storetitle
FROM (FROM clean_listings UNION ALL BY NAME FROM wh_seller)
WHERE seller_sellerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_sellerid ORDER BY row_seq DESC NULLS LAST) = 1
