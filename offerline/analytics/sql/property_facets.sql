-- The offers and units of each property in each category.
-- uses: offer_properties
SELECT
    catid, facet_name, facet_value, count(*) AS item_count, sum(sales) AS units_sold,
    count(*) / any_value(category_items) AS item_share
FROM offer_properties
GROUP BY catid, facet_name, facet_value
