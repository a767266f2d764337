-- The decoded messages, with the prices and sales of the rejected ones respelled.
-- uses: decode_messages, stream_rejects
FROM decode_messages ANTI JOIN stream_rejects USING (msg_partition, msg_offset)
UNION ALL
SELECT * EXCLUDE (prices) REPLACE (
    prices[1] AS sku_price,
    prices[2] AS sku_promotionprice,
    regexp_replace(sales, '^ *([0-9,]+)(\+| sold) *$', '\1') AS sales
)
FROM (
    SELECT
        *,
        list_transform(
            [sku_price, sku_promotionprice],
            lambda price: CASE
                WHEN regexp_full_match(price || '-', '( *\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)? *[-–]){1,2}')
                THEN split_part(translate(price, '–$, ', '-'), '-', 1)
                    || ' - ' || split_part(translate(price, '–$, ', '-'), '-', -1)
                ELSE price
            END
        ) AS prices
    FROM decode_messages SEMI JOIN stream_rejects USING (msg_partition, msg_offset)
)
