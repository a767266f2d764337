-- The distinct product rows.
-- uses: clean_listings
SELECT DISTINCT itemid, title, available, sku_isbulk FROM clean_listings
