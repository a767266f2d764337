-- Each seller in the fact with its figures and its rank by units sold.
WITH units AS (
    SELECT seller_sellerid, sum(sales) AS units
    FROM (
        SELECT seller_sellerid, itemid, max(sales) AS sales
        FROM wh_fact WHERE itemid IS NOT NULL AND NOT isnan(sales) GROUP BY ALL
    )
    GROUP BY ALL
), figures AS (
    SELECT
        seller_sellerid, count(*) AS fact_rows, count(DISTINCT itemid) AS item_count,
        sum(reviews_averagestarrate * reviews_count) FILTER (rated) / sum(reviews_count) FILTER (rated) AS avg_stars,
        avg(shippingoutdays) FILTER (shippingoutdays > 0 AND NOT isnan(shippingoutdays)) AS avg_dispatch_days
    FROM (
        SELECT
            *,
            reviews_averagestarrate > 0 AND reviews_count > 0
                AND NOT isnan(reviews_averagestarrate * reviews_count) AS rated
        FROM wh_fact
    )
    WHERE seller_sellerid IS NOT NULL
    GROUP BY ALL
)
SELECT
    figures.*, seller_storetitle, coalesce(units, 0) AS units_sold,
    rank() OVER (ORDER BY units_sold DESC) AS sales_rank
FROM figures LEFT JOIN units USING (seller_sellerid) LEFT JOIN wh_seller USING (seller_sellerid)
