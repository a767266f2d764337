-- Each listed route and service with its smallest stored id, or else the next free one.
-- uses: clean_listings
WITH seen AS (
    SELECT
        'shipping' AS dimension, shippingfrom AS attr_1, shippingto AS attr_2, min(row_seq) AS first_seq, count(*) AS n
    FROM clean_listings GROUP BY ALL
    UNION ALL
    SELECT 'service', service_title, service_desc, min(row_seq), count(*) FROM clean_listings GROUP BY ALL
), entries AS (
    SELECT dimension, attr_1, attr_2, TRY_CAST(id AS BIGINT) AS id
    FROM (SELECT 'shipping', * FROM wh_shipping UNION ALL SELECT 'service', * FROM wh_service)
        AS stored (dimension, id, attr_1, attr_2)
    WHERE regexp_full_match(id, '[0-9]{1,18}')
), matched AS (
    SELECT
        *,
        (
            SELECT min(id) FROM entries e
            WHERE e.dimension = seen.dimension
                AND e.attr_1 IS NOT DISTINCT FROM seen.attr_1 AND e.attr_2 IS NOT DISTINCT FROM seen.attr_2
        ) AS id,
        (SELECT coalesce(max(id), 0) FROM entries e WHERE e.dimension = seen.dimension) AS greatest_id
    FROM seen
)
SELECT
    dimension, attr_1, attr_2, id IS NULL AS is_new, n AS listing_rows,
    coalesce(id, greatest_id + row_number() OVER (PARTITION BY dimension, id ORDER BY first_seq)) AS dim_id
FROM matched
