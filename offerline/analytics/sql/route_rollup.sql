-- Delivery time and parcel size per route, per origin and in total.
SELECT
    CASE grouping(shippingfrom, shippingto) WHEN 0 THEN 'route' WHEN 1 THEN 'origin' ELSE 'total' END AS grain,
    shippingfrom, shippingto, count(*) AS fact_rows, count(DISTINCT itemid) AS item_count,
    avg(shippingoutdays + 3) FILTER (NOT isnan(shippingoutdays)) AS avg_delivery_days,
    median(package_weight) FILTER (NOT isnan(package_weight)) AS median_weight,
    avg(volume) FILTER (NOT isnan(volume)) AS avg_volume
FROM (SELECT *, package_length * package_height * package_width AS volume FROM wh_fact)
LEFT JOIN wh_shipping USING (shipping_id)
GROUP BY ROLLUP (shippingfrom, shippingto)
