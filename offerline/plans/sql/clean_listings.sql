-- The listings that have a route and both price texts, in the 30 warehouse columns.
-- uses: parsed_listings
SELECT
    row_seq, available, itemid, seller_sellerid, seller_storeid, seller_storetitle, service_id,
    shippingfrom, shippingto, shipping_id, sku_isbulk, title,
    CASE WHEN NOT isnan(COLUMNS('wishcount|^reviews_|^sku_bulk_|sku_quantity|shippingoutdays'))
        THEN COLUMNS('wishcount|^reviews_|^sku_bulk_|sku_quantity|shippingoutdays') ELSE 0
    END,
    CASE WHEN NOT isnan(seller_storerating) THEN seller_storerating END AS seller_storerating,
    translate(service_title, '[]', '') AS service_title,
    translate(service_desc, '[]', '') AS service_desc,
    sales_from_digits AS sales,
    coalesce(price_min, 0) AS min_price,
    coalesce(price_max, 0) AS max_price,
    coalesce(promotionprice_min, 0) AS min_promotionprice,
    coalesce(promotionprice_max, 0) AS max_promotionprice,
    package_weight, package_length, package_height, package_width
FROM parsed_listings
WHERE COLUMNS(['shippingfrom', 'shippingto', 'sku_price', 'sku_promotionprice']) IS NOT NULL
