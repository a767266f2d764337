-- The distinct seller rows.
-- uses: clean_listings
SELECT DISTINCT seller_sellerid, seller_storetitle FROM clean_listings
