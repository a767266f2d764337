-- Every message as typed listing fields.
-- uses: message_objects
WITH looked_up AS (
    SELECT
        *,
        json_extract(payload, [
            'available', 'catId', 'description_images', 'images', 'itemId', 'itemUrl', 'packageDetail',
            'properties_list', 'reviews_averageStarRate', 'reviews_count', 'sales', 'seller_companyId',
            'seller_sellerId', 'seller_storeId', 'seller_storeRating', 'seller_storeTitle', 'service_desc',
            'service_id', 'service_title', 'shippingFrom', 'shippingOutDays', 'shippingTo', 'shipping_id',
            'sku_bulk_discount', 'sku_bulk_quantity', 'sku_isBulk', 'sku_price', 'sku_promotionPrice',
            'sku_quantity', 'sku_unit', 'title', 'wishCount'
        ]) AS fields
    FROM message_objects
), typed AS (
    SELECT
        *,
        list_transform(fields, lambda field: CASE WHEN field::VARCHAR <> 'NaN' THEN field ->> '$' END) AS texts,
        list_transform(
            list_transform(fields, lambda field: TRY_CAST(field::VARCHAR AS DOUBLE)),
            lambda number: CASE WHEN isfinite(number) THEN number END
        ) AS numbers,
        list_transform(
            fields, lambda field: CASE field::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        ) AS flags
    FROM looked_up
)
SELECT
    msg_partition, msg_offset, sent_at, payload IS NOT NULL AS readable,
    flags[1] AS available, texts[2] AS catid, texts[3] AS description_images, texts[4] AS images,
    texts[5] AS itemid, texts[6] AS itemurl, texts[7] AS packagedetail, texts[8] AS properties_list,
    numbers[9] AS reviews_averagestarrate, numbers[10] AS reviews_count, texts[11] AS sales,
    texts[12] AS seller_companyid, texts[13] AS seller_sellerid, texts[14] AS seller_storeid,
    numbers[15] AS seller_storerating, texts[16] AS seller_storetitle, texts[17] AS service_desc,
    texts[18] AS service_id, texts[19] AS service_title, texts[20] AS shippingfrom, numbers[21] AS shippingoutdays,
    texts[22] AS shippingto, texts[23] AS shipping_id, numbers[24] AS sku_bulk_discount,
    numbers[25] AS sku_bulk_quantity, flags[26] AS sku_isbulk, texts[27] AS sku_price,
    texts[28] AS sku_promotionprice, numbers[29] AS sku_quantity, texts[30] AS sku_unit, texts[31] AS title,
    numbers[32] AS wishcount
FROM typed
