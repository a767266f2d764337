-- What the two serving stores hold for each accepted message.
-- uses: stream_enrich
SELECT
    msg_partition, msg_offset, id, itemid, title, sku_price, seller_storetitle AS raw_storetitle,
    translate(seller_storetitle, '",[]', '') AS seller_storetitle,
    total_price, discount_percentage, price_category, shipping_duration
FROM stream_enrich
