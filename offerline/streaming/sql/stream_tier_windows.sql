-- Hourly figures per price tier.
-- uses: stream_enrich
SELECT
    date_trunc('hour', sent_at) AS window_start, price_category, count(*) AS messages,
    avg(total_price) AS avg_stock_value, max(total_price) AS max_stock_value,
    avg(discount_percentage) AS avg_discount, avg(shipping_duration) AS avg_delivery_days
FROM stream_enrich
GROUP BY ALL
