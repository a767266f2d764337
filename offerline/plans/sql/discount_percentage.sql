-- The discount of each accepted listing.
-- uses: enriched_listings
SELECT row_seq, price_max, promotionprice_max, discount_percentage FROM enriched_listings
