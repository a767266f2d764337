-- Each offer with the figures of all offers that it can reach through shared pictures.
-- uses: current_offers
WITH RECURSIVE pictures AS (
    SELECT itemid, nullif(trim(unnest(string_split(translate(images, '[]''"', ''), ',')), ' '), '') AS picture
    FROM current_offers
), reached AS (
    SELECT itemid, itemid AS other FROM current_offers
    UNION
    SELECT reached.itemid, b.itemid
    FROM reached JOIN pictures AS a ON a.itemid = reached.other JOIN pictures AS b USING (picture)
)
SELECT
    itemid, family_id, count(*) OVER kin AS family_items, count(DISTINCT seller_sellerid) OVER kin AS family_sellers,
    sum(sales) OVER kin AS family_units,
    min(min_promotionprice) FILTER (min_promotionprice > 0) OVER kin AS lowest_price
FROM current_offers JOIN (SELECT itemid, min(other) AS family_id FROM reached GROUP BY itemid) USING (itemid)
WINDOW kin AS (PARTITION BY family_id)
