-- The routes and the services, numbered by first appearance.
-- uses: warehouse_load_new_keys
SELECT 'shipping' AS dimension, shippingfrom AS attr_1, shippingto AS attr_2, shipping_id AS dim_id
FROM warehouse_load_new_keys
UNION
SELECT 'service', service_title, service_desc, service_id FROM warehouse_load_new_keys
