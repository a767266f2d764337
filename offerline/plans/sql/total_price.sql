-- The stock value of each accepted listing.
-- uses: enriched_listings
SELECT row_seq, sku_quantity, price_min, price_max, total_price FROM enriched_listings
