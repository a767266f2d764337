-- Each accepted message with its item's last priced snapshot up to the time it was sent.
-- uses: stream_enrich, daily_item_snapshots
SELECT
    msg_partition, msg_offset, live.itemid, sent_at, promotionprice_min AS live_price,
    loaded_at, min_promotionprice AS staged_price, live_price / staged_price AS price_ratio,
    CASE WHEN staged.sales > 0 THEN live.sales - staged.sales END AS units_since
FROM stream_enrich AS live
ASOF LEFT JOIN (FROM daily_item_snapshots WHERE min_promotionprice > 0) AS staged
    ON staged.itemid = live.itemid AND loaded_at <= sent_at
