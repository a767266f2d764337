-- Each item's last staged row of each day, counting only the latest copy of a row.
-- uses: typed_staging_rows
SELECT
    itemid, current_datetime::DATE AS snapshot_date, current_datetime AS loaded_at, row_seq, seller_sellerid,
    available, sales, sku_quantity, wishcount, min_price, min_promotionprice
FROM (
    FROM typed_staging_rows
    WHERE current_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY current_datetime DESC) = 1
)
WHERE itemid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY itemid, snapshot_date ORDER BY row_seq DESC) = 1
