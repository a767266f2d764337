-- Each accepted message as a flat record.
-- uses: stream_enrich
SELECT * EXCLUDE (
    sent_at, sku_unit, price_min, price_max, promotionprice_min, promotionprice_max,
    total_price, discount_percentage, price_category, shipping_duration
)
FROM stream_enrich
