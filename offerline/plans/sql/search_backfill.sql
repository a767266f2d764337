-- The search document of each accepted listing.
-- uses: enriched_listings
SELECT
    row_seq,
    regexp_replace(md5(':extract:' || row_seq), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS id,
    wishcount, reviews_count, reviews_averagestarrate, sku_quantity, sku_bulk_quantity, sku_bulk_discount, sales,
    translate(seller_storetitle, '",[]', '') AS seller_storetitle,
    translate(service_desc, '",[]', '') AS service_desc,
    price_min, price_max, promotionprice_min, promotionprice_max,
    total_price, discount_percentage, price_category, shipping_duration
FROM enriched_listings
