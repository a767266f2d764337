-- The product of the weekly geometric means of price changes.
-- uses: daily_item_snapshots
WITH prices AS (
    SELECT
        itemid, date_trunc('week', snapshot_date)::DATE AS week_start,
        arg_max(min_promotionprice, snapshot_date) AS price
    FROM daily_item_snapshots
    WHERE min_promotionprice > 0
    GROUP BY ALL
), links AS (
    SELECT
        later.week_start, count(*) AS priced_items, count(earlier.price) AS matched_items,
        coalesce(geomean(later.price / earlier.price), 1) AS link_ratio
    FROM prices AS later
    LEFT JOIN prices AS earlier ON earlier.itemid = later.itemid AND earlier.week_start = later.week_start - 7
    GROUP BY later.week_start
)
SELECT *, 100 * product(link_ratio) OVER (ORDER BY week_start) AS price_index FROM links
