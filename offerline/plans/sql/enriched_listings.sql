-- The listings that the real-time rules accept, with the figures derived from them.
-- uses: parsed_listings
WITH accepted AS (
    SELECT
        * EXCLUDE (
            sales, sales_without_commas, sales_as_written, sales_from_digits,
            package_weight, package_length, package_height, package_width,
            wishcount, reviews_count, reviews_averagestarrate, sku_quantity,
            sku_bulk_quantity, sku_bulk_discount, shippingoutdays
        ),
        sales_without_commas AS sales,
        CASE WHEN isfinite(COLUMNS('wishcount|^reviews_|^sku_bulk_|sku_quantity|shippingoutdays'))
            THEN COLUMNS('wishcount|^reviews_|^sku_bulk_|sku_quantity|shippingoutdays') ELSE 0
        END
    FROM parsed_listings
    WHERE COLUMNS([
        'shippingfrom', 'shippingto', 'price_min', 'price_max', 'promotionprice_min', 'promotionprice_max',
        'sales_without_commas', 'seller_storetitle', 'service_desc'
    ]) IS NOT NULL
)
SELECT
    *,
    sku_quantity * (price_max + price_min) / 2 AS total_price,
    CASE WHEN price_max = 0 THEN 0 ELSE (price_max - promotionprice_max) / price_max * 100 END AS discount_percentage,
    CASE WHEN total_price <= 50 THEN 'Low' WHEN total_price <= 200 THEN 'Medium' ELSE 'High' END AS price_category,
    shippingoutdays + 3 AS shipping_duration
FROM accepted
