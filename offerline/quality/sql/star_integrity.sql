-- The keys that are only in the fact or only in their dimension.
WITH used AS (
    SELECT 'product' AS dimension, itemid AS dim_key, count(*) AS n FROM wh_fact GROUP BY ALL
    UNION ALL SELECT 'shipping', shipping_id, count(*) FROM wh_fact GROUP BY ALL
    UNION ALL SELECT 'service', service_id, count(*) FROM wh_fact GROUP BY ALL
    UNION ALL SELECT 'seller', seller_sellerid, count(*) FROM wh_fact GROUP BY ALL
), stored AS (
    SELECT 'product' AS dimension, itemid AS dim_key FROM wh_product
    UNION ALL SELECT 'shipping', shipping_id FROM wh_shipping
    UNION ALL SELECT 'service', service_id FROM wh_service
    UNION ALL SELECT 'seller', seller_sellerid FROM wh_seller
)
SELECT dimension, dim_key, CASE WHEN dim_key IS NULL THEN 'null_key' ELSE 'orphan' END AS problem, n AS fact_rows
FROM used ANTI JOIN stored USING (dimension, dim_key)
UNION ALL
SELECT dimension, dim_key, 'unused', 0 FROM stored ANTI JOIN used USING (dimension, dim_key)
