-- Each distinct dimension row, with the number of versions that its key has.
-- uses: clean_listings
SELECT
    dimension, dim_key, attr_1, attr_2, attr_3,
    count(*) AS listing_rows, min(row_seq) AS first_seq, max(row_seq) AS last_seq,
    count(*) OVER (PARTITION BY dimension, dim_key) AS versions
FROM (
    SELECT row_seq, 'product', itemid, title, available::VARCHAR, sku_isbulk::VARCHAR FROM clean_listings
    UNION ALL SELECT row_seq, 'shipping', shipping_id, shippingfrom, shippingto, NULL FROM clean_listings
    UNION ALL SELECT row_seq, 'service', service_id, service_title, service_desc, NULL FROM clean_listings
    UNION ALL SELECT row_seq, 'seller', seller_sellerid, seller_storetitle, NULL, NULL FROM clean_listings
) AS sightings (row_seq, dimension, dim_key, attr_1, attr_2, attr_3)
GROUP BY dimension, dim_key, attr_1, attr_2, attr_3
