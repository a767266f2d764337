-- Per category, the slope of daily sales on price, both as logarithms and centred within each item.
-- uses: daily_item_snapshots, current_offers
WITH steps AS (
    SELECT
        itemid, lag(min_promotionprice) OVER days AS price, sales - lag(sales) OVER days AS rise,
        snapshot_date - lag(snapshot_date) OVER days AS days_between
    FROM daily_item_snapshots
    WHERE sales > 0
    WINDOW days AS (PARTITION BY itemid ORDER BY snapshot_date)
), centred AS (
    SELECT
        itemid,
        ln(price) - avg(ln(price)) OVER item AS x,
        ln(rise / days_between) - avg(ln(rise / days_between)) OVER item AS y
    FROM steps
    WHERE price > 0 AND rise > 0
    WINDOW item AS (PARTITION BY itemid)
    QUALIFY count(*) OVER item >= 2
)
SELECT
    catid, count(DISTINCT itemid) AS item_count, count(*) AS intervals,
    CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN current_offers USING (itemid)
WHERE catid IS NOT NULL
GROUP BY catid
