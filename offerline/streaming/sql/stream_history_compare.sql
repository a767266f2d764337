-- Each accepted message against the warehouse.
-- uses: stream_enrich
SELECT
    msg_partition, msg_offset, itemid, seller_sellerid, promotionprice_min AS live_price, history_low, history_high,
    coalesce(itemid IN (SELECT itemid FROM wh_product), false) AS known_item,
    coalesce(seller_sellerid IN (SELECT seller_sellerid FROM wh_seller), false) AS known_seller,
    CASE
        WHEN history_low IS NULL THEN 'no_history'
        WHEN live_price < history_low THEN 'below'
        WHEN live_price > history_high THEN 'above'
        ELSE 'within'
    END AS verdict
FROM stream_enrich
LEFT JOIN (
    SELECT itemid, min(min_promotionprice) AS history_low, max(min_promotionprice) AS history_high
    FROM wh_fact WHERE min_promotionprice > 0 AND NOT isnan(min_promotionprice) GROUP BY itemid
) USING (itemid)
