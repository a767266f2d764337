-- The bounds of each list price.
-- uses: parsed_listings
SELECT row_seq, sku_price, price_min AS low, price_max AS high FROM parsed_listings
