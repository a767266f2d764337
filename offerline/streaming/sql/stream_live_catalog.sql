-- Each item's latest accepted message, or else its historical offer.
-- uses: stream_enrich, current_offers
SELECT
    itemid, 'stream' AS origin, title, available, seller_sellerid, sales, sku_quantity, promotionprice_min AS price,
    sent_at AS updated_at, count(*) OVER (PARTITION BY itemid) AS update_count
FROM stream_enrich
WHERE itemid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1
UNION ALL
SELECT itemid, 'history', title, available, seller_sellerid, sales, sku_quantity, min_promotionprice, NULL, 0
FROM current_offers ANTI JOIN stream_enrich USING (itemid)
