-- The stock of each item's latest accepted listing, by every subset of tier, origin and bulk offer.
-- uses: enriched_listings
SELECT
    grouping(price_category, shippingfrom, sku_isbulk)::INTEGER AS rolled_up, price_category, shippingfrom, sku_isbulk,
    count(*) AS item_count, sum(sku_quantity) AS stock_units, sum(total_price) AS stock_value,
    coalesce(sum(total_price * sku_bulk_discount / 100) FILTER (sku_isbulk), 0) AS bulk_rebate
FROM enriched_listings
WHERE row_seq IN (SELECT max(row_seq) FROM enriched_listings WHERE itemid IS NOT NULL GROUP BY itemid)
GROUP BY CUBE (price_category, shippingfrom, sku_isbulk)
HAVING count(*) > 0
