-- The plans, items, sellers and units of each term in the service titles.
WITH terms AS (
    SELECT DISTINCT service_id, trim(unnest(string_split(translate(service_title, '[]''"', ''), ',')), ' ') AS term
    FROM wh_service
), counted AS (
    SELECT
        term, service_id, itemid, seller_sellerid, available, CASE WHEN isnan(sales) THEN 0 ELSE sales END AS units,
        row_number() OVER (PARTITION BY term, itemid ORDER BY units DESC) = 1 AS is_peak
    FROM wh_fact JOIN terms USING (service_id) LEFT JOIN wh_product USING (itemid)
    WHERE itemid IS NOT NULL AND term <> ''
)
SELECT
    term, count(DISTINCT service_id) AS plan_count, count(DISTINCT itemid) AS item_count,
    count(DISTINCT seller_sellerid) AS seller_count, count(DISTINCT itemid) FILTER (available) AS available_items,
    sum(units) FILTER (is_peak) AS units_sold
FROM counted
GROUP BY term
