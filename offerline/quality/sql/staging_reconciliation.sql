-- The rows that were staged more than once.
-- uses: lake_copies
SELECT
    row_seq,
    count(*) FILTER (staged_in = 'csv') AS csv_copies,
    count(*) FILTER (staged_in = 'db') AS db_copies,
    min(current_datetime) AS first_loaded,
    max(current_datetime) AS last_loaded,
    count(DISTINCT (
        list_transform(
            [
                itemid, seller_sellerid, seller_storeid, seller_storetitle, service_desc, service_id, service_title,
                shippingfrom, shippingto, shipping_id, title
            ],
            lambda content: nullif(content, '')
        ),
        available, sku_isbulk, reviews_averagestarrate, reviews_count, sales, seller_storerating, shippingoutdays,
        sku_bulk_discount, sku_bulk_quantity, sku_quantity, wishcount, min_price, max_price,
        min_promotionprice, max_promotionprice, package_weight, package_length, package_height, package_width
    )) AS versions
FROM lake_copies
GROUP BY row_seq
HAVING count(*) > 1
