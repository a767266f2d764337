-- The top-level fields and JSON types of each day's readable messages.
-- uses: message_objects
WITH readable AS (
    SELECT *, sent_at::DATE AS sent_date, count(*) OVER (PARTITION BY sent_at::DATE) AS of_the_day
    FROM message_objects
    WHERE payload IS NOT NULL
), fields AS (
    SELECT
        sent_date, of_the_day, field.key AS field_name,
        CASE
            WHEN field.value::VARCHAR = 'NaN' THEN 'nan'
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM readable, LATERAL json_each(payload) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
)
SELECT
    sent_date, field_name, json_type, count(*) AS messages, count(*) / of_the_day AS message_share,
    field_name IN (
        'available', 'catId', 'description_images', 'images', 'itemId', 'itemUrl', 'packageDetail',
        'properties_list', 'reviews_averageStarRate', 'reviews_count', 'sales', 'seller_companyId',
        'seller_sellerId', 'seller_storeId', 'seller_storeRating', 'seller_storeTitle', 'service_desc',
        'service_id', 'service_title', 'shippingFrom', 'shippingOutDays', 'shippingTo', 'shipping_id',
        'sku_bulk_discount', 'sku_bulk_quantity', 'sku_isBulk', 'sku_price', 'sku_promotionPrice',
        'sku_quantity', 'sku_unit', 'title', 'wishCount'
    ) AS known_field
FROM fields
GROUP BY sent_date, of_the_day, field_name, json_type
