-- The ten best-selling available offers of each category.
-- uses: current_offers
SELECT
    catid, itemid, title, seller_sellerid, sales, reviews_count, min_promotionprice,
    (row_number() OVER (PARTITION BY catid ORDER BY sales DESC, reviews_count DESC, itemid))::INTEGER AS sales_rank
FROM current_offers
WHERE catid IS NOT NULL AND available
QUALIFY sales_rank <= 10
