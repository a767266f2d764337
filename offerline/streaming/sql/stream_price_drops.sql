-- The messages priced at most nine tenths of the item's message before.
-- uses: stream_enrich
SELECT *, (old_price - new_price) / old_price * 100 AS drop_percent
FROM (
    SELECT
        msg_partition, msg_offset, itemid, sent_at, promotionprice_min AS new_price,
        lag(promotionprice_min) OVER (PARTITION BY itemid ORDER BY sent_at, msg_partition, msg_offset) AS old_price
    FROM stream_enrich
    WHERE itemid IS NOT NULL AND promotionprice_min > 0
)
WHERE new_price <= 0.9::DOUBLE * old_price
