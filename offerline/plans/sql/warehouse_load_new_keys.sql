-- Each cleaned row with its route and its service numbered by first appearance.
-- uses: clean_listings
SELECT
    row_seq, itemid, shippingfrom, shippingto, service_title, service_desc,
    dense_rank() OVER (ORDER BY route_seen) AS shipping_id,
    dense_rank() OVER (ORDER BY service_seen) AS service_id
FROM (
    SELECT
        *,
        min(row_seq) OVER (PARTITION BY shippingfrom, shippingto) AS route_seen,
        min(row_seq) OVER (PARTITION BY service_title, service_desc) AS service_seen
    FROM clean_listings
)
