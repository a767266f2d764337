-- Per seller and day, the rise of its items' sales above their earlier peaks.
-- uses: daily_item_snapshots
WITH gains AS (
    SELECT
        *,
        greatest(
            sales - max(sales) OVER (
                PARTITION BY itemid ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ),
            0
        ) AS gain
    FROM daily_item_snapshots
    WHERE sales > 0
)
SELECT
    seller_sellerid, snapshot_date, count(*) AS item_count, sum(gain) AS units_sold,
    sum(gain * coalesce(min_promotionprice, 0)) AS revenue,
    sum(sum(gain)) OVER (PARTITION BY seller_sellerid ORDER BY snapshot_date RANGE INTERVAL 6 DAY PRECEDING) AS units_7d
FROM gains
WHERE seller_sellerid IS NOT NULL
GROUP BY seller_sellerid, snapshot_date
