-- Figures per category over six hours from every full hour.
-- uses: stream_enrich
SELECT
    date_trunc('hour', sent_at) - to_hours(hours_back) AS window_start, catid,
    count(*) AS messages, count(DISTINCT itemid) AS item_count,
    min(promotionprice_min) FILTER (promotionprice_min > 0) AS lowest_price,
    avg((NOT available)::INTEGER) AS unavailable_share
FROM (SELECT *, unnest(range(6)) AS hours_back FROM stream_enrich WHERE catid IS NOT NULL)
GROUP BY ALL
