-- The search documents of the messages that pass as they were sent or once respelled.
-- uses: row_id, enriched_listings with respelled_messages as listings
SELECT
    msg_partition, msg_offset, id, wishcount, reviews_count, reviews_averagestarrate,
    sku_quantity, sku_bulk_quantity, sku_bulk_discount, sales,
    translate(COLUMNS(['seller_storetitle', 'service_desc']), '",[]', ''),
    price_min, price_max, promotionprice_min, promotionprice_max,
    total_price, discount_percentage, price_category, shipping_duration
FROM enriched_listings JOIN (SELECT DISTINCT * FROM row_id) USING (msg_partition, msg_offset)
