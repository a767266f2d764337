-- Each category's size and the concentration of its sellers.
-- uses: current_offers
WITH shares AS (
    SELECT catid, seller_sellerid, sum(sales) / sum(sum(sales)) OVER (PARTITION BY catid) AS share
    FROM current_offers
    WHERE seller_sellerid IS NOT NULL AND sales > 0
    GROUP BY catid, seller_sellerid
), dominance AS (
    SELECT
        catid, sum(share * share) AS concentration,
        first(seller_sellerid ORDER BY share DESC, seller_sellerid) AS top_seller
    FROM shares
    GROUP BY catid
), sizes AS (
    SELECT
        catid, count(*) AS item_count, count(DISTINCT seller_sellerid) AS seller_count, sum(sales) AS units_sold,
        sum(sales * min_promotionprice) AS revenue, sum(sales) / nullif(sum(sum(sales)) OVER (), 0) AS units_share
    FROM current_offers
    GROUP BY catid
)
SELECT sizes.*, concentration, top_seller
FROM sizes LEFT JOIN dominance ON dominance.catid IS NOT DISTINCT FROM sizes.catid
