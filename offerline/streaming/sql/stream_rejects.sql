-- Each message that is not accepted, with the first reason that applies.
-- uses: topic_source, parsed_listings with decode_messages as listings
SELECT
    msg_partition, msg_offset, sent_at, itemid, octet_length(msg_value) AS payload_bytes,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN shippingfrom IS NULL OR shippingto IS NULL THEN 'no_route'
        WHEN price_min IS NULL OR price_max IS NULL THEN 'bad_price'
        WHEN promotionprice_min IS NULL OR promotionprice_max IS NULL THEN 'bad_promotion'
        WHEN sales_without_commas IS NULL THEN 'bad_sales'
        WHEN seller_storetitle IS NULL THEN 'no_store_title'
        WHEN service_desc IS NULL THEN 'no_service_desc'
    END AS reason
FROM parsed_listings JOIN topic_source USING (msg_partition, msg_offset, sent_at)
WHERE reason IS NOT NULL
