-- Each cleaned row with the numbers of its route and its service, as text.
-- uses: warehouse_load_new_keys
SELECT * EXCLUDE (itemid) REPLACE (shipping_id::VARCHAR AS shipping_id, service_id::VARCHAR AS service_id)
FROM warehouse_load_new_keys
