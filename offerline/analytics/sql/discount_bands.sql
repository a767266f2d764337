-- Sales and wishes per category and depth of promotion.
-- uses: current_offers
SELECT
    catid,
    CASE
        WHEN discount < 0 THEN 'markup' WHEN discount = 0 THEN 'none' WHEN discount < 20 THEN 'light'
        WHEN discount < 50 THEN 'medium' ELSE 'deep'
    END AS band,
    count(*) AS item_count, avg(discount) AS avg_discount, avg(wishcount) AS avg_wishes, sum(sales) AS units_sold,
    median(sales) AS median_sales, avg(sales) / nullif(any_value(category_sales), 0) AS sales_lift
FROM (
    SELECT
        *, (max_price - max_promotionprice) / max_price * 100 AS discount,
        avg(sales) OVER (PARTITION BY catid) AS category_sales
    FROM current_offers
    WHERE max_price > 0 AND max_promotionprice > 0
)
GROUP BY catid, band
