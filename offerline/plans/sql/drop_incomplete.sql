-- The accepted listings with the values that had to be present.
-- uses: enriched_listings
SELECT
    row_seq, shippingfrom, shippingto, price_min, price_max, promotionprice_min, promotionprice_max,
    sales, seller_storetitle, service_desc
FROM enriched_listings
