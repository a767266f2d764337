-- The price tier of each accepted listing.
-- uses: enriched_listings
SELECT row_seq, total_price, price_category FROM enriched_listings
