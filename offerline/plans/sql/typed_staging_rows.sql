-- The staging table in the lake's types, with the load time also as it was written.
SELECT
    row_seq, available, seller_sellerid, seller_storetitle, service_desc, service_id, service_title,
    shippingfrom, shippingto, shipping_id, sku_isbulk, title,
    itemid::VARCHAR AS itemid,
    seller_storeid::VARCHAR AS seller_storeid,
    CASE WHEN NOT isnan(COLUMNS('^(reviews|min|max|package|sku_bulk)_|sales|rating|outdays|quantity|wishcount'))
        THEN COLUMNS('^(reviews|min|max|package|sku_bulk)_|sales|rating|outdays|quantity|wishcount')
    END,
    CASE WHEN regexp_full_match(current_datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(current_datetime, '%Y-%m-%d %H:%M:%S')
    END AS current_datetime,
    staging_rows.current_datetime AS load_time_text
FROM staging_rows
