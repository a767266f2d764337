-- The fact of a load, each row with the attributes that its keys have afterwards.
-- uses: sales_fact, upsert_product, upsert_shipping, upsert_service, upsert_seller
SELECT *
FROM sales_fact
LEFT JOIN upsert_product USING (itemid)
LEFT JOIN upsert_shipping USING (shipping_id)
LEFT JOIN upsert_service USING (service_id)
LEFT JOIN upsert_seller USING (seller_sellerid)
