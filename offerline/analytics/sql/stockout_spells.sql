-- An item's unavailable snapshots, grouped by the date on which it was next available.
-- uses: daily_item_snapshots
SELECT
    itemid, min(snapshot_date) AS start_date, max(snapshot_date) AS last_date, count(*) AS snapshots,
    first(seller_sellerid ORDER BY snapshot_date) AS seller_sellerid,
    back_date, (back_date - start_date)::INTEGER AS days_out
FROM (
    SELECT *, min(snapshot_date) FILTER (available) OVER (PARTITION BY itemid ORDER BY snapshot_date DESC) AS back_date
    FROM daily_item_snapshots
)
WHERE NOT available
GROUP BY itemid, back_date
