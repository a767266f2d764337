-- The measures for which a missing value becomes 0.
SELECT
    row_seq,
    CASE WHEN NOT isnan(COLUMNS('wishcount|^reviews_|^sku_bulk_|sku_quantity|shippingoutdays'))
        THEN COLUMNS('wishcount|^reviews_|^sku_bulk_|sku_quantity|shippingoutdays') ELSE 0
    END
FROM listings
