-- Every subset of every offer's properties, kept if enough offers have it.
-- uses: offer_properties
WITH RECURSIVE held AS (
    SELECT itemid, sales, all_items, facet_name || ':' || facet_value AS property FROM offer_properties
), subsets AS (
    SELECT *, property AS property_set, 1 AS set_size FROM held
    UNION ALL
    SELECT held.*, property_set || ',' || held.property, set_size + 1
    FROM subsets JOIN held ON held.itemid = subsets.itemid AND held.property > subsets.property
)
SELECT property_set, set_size, count(*) AS item_count, count(*) / all_items AS item_share, sum(sales) AS units_sold
FROM subsets
WHERE set_size >= 2
GROUP BY property_set, set_size, all_items
HAVING count(*) >= 2 AND count(*) * 100 >= all_items
