-- The bounds of each promotion price.
-- uses: parsed_listings
SELECT row_seq, sku_promotionprice, promotionprice_min AS low, promotionprice_max AS high FROM parsed_listings
