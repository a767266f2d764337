-- The landed records that have a readable position and load time.
-- uses: csv_fields with landing_csv as listing_csv
SELECT
    file_name, line_no, TRY_CAST(texts[1] AS BIGINT) AS row_seq, flags[2] AS available, texts[3] AS itemid,
    numbers[4] AS reviews_averagestarrate, numbers[5] AS reviews_count, numbers[6] AS sales,
    texts[7] AS seller_sellerid, texts[8] AS seller_storeid, numbers[9] AS seller_storerating,
    texts[10] AS seller_storetitle, texts[11] AS service_desc, texts[12] AS service_id, texts[13] AS service_title,
    texts[14] AS shippingfrom, numbers[15] AS shippingoutdays, texts[16] AS shippingto, texts[17] AS shipping_id,
    numbers[18] AS sku_bulk_discount, numbers[19] AS sku_bulk_quantity, flags[20] AS sku_isbulk,
    numbers[21] AS sku_quantity, texts[22] AS title, numbers[23] AS wishcount, numbers[24] AS min_price,
    numbers[25] AS max_price, numbers[26] AS min_promotionprice, numbers[27] AS max_promotionprice,
    numbers[28] AS package_weight, numbers[29] AS package_length, numbers[30] AS package_height,
    numbers[31] AS package_width, try_strptime(texts[32], '%Y-%m-%d %H:%M:%S') AS current_datetime
FROM csv_fields
WHERE regexp_full_match(texts[1], ' *[+-]?[0-9]+ *') AND row_seq IS NOT NULL
    AND strftime(current_datetime, '%Y-%m-%d %H:%M:%S') = texts[32]
