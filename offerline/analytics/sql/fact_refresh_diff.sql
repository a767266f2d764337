-- Each item's rows, sales and price in the stored fact and in the rebuilt one.
-- uses: sales_fact
SELECT
    itemid,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    CASE WHEN old_rows = 0 THEN 'new' WHEN new_rows = 0 THEN 'gone' ELSE 'kept' END AS item_state,
    max(sales) FILTER (NOT is_new AND NOT isnan(sales)) AS old_sales,
    max(sales) FILTER (is_new) AS new_sales,
    new_sales - old_sales AS units_gained,
    min(min_price) FILTER (NOT is_new AND min_price > 0 AND NOT isnan(min_price)) AS old_price,
    min(min_price) FILTER (is_new AND min_price > 0) AS new_price
FROM (SELECT *, false AS is_new FROM wh_fact UNION ALL BY NAME SELECT *, true AS is_new FROM sales_fact)
WHERE itemid IS NOT NULL
GROUP BY itemid
