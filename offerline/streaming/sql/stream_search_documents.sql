-- Each accepted message as a search document.
-- uses: stream_enrich
SELECT
    msg_partition, msg_offset, id, wishcount, reviews_count, reviews_averagestarrate,
    sku_quantity, sku_bulk_quantity, sku_bulk_discount, sales,
    translate(COLUMNS(['seller_storetitle', 'service_desc']), '",[]', ''),
    price_min, price_max, promotionprice_min, promotionprice_max,
    total_price, discount_percentage, price_category, shipping_duration
FROM stream_enrich
