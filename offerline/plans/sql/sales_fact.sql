-- The distinct combinations of the four keys and the measures.
-- uses: clean_listings
SELECT DISTINCT
    itemid, shipping_id, service_id, seller_sellerid, sales, sku_quantity, wishcount, reviews_count,
    reviews_averagestarrate, sku_bulk_quantity, sku_bulk_discount, min_price, max_price, min_promotionprice,
    max_promotionprice, shippingoutdays, package_weight, package_length, package_height, package_width,
    seller_storerating
FROM clean_listings
