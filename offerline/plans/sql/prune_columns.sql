-- The listings without the fields that the warehouse does not store.
SELECT * EXCLUDE (
    catid, description_images, images, itemurl, packagedetail, properties_list, seller_companyid,
    sku_price, sku_promotionprice, sku_unit
)
FROM listings
