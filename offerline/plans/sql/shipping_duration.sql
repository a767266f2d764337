-- The delivery days of each accepted listing.
-- uses: enriched_listings
SELECT row_seq, shippingoutdays, shipping_duration FROM enriched_listings
