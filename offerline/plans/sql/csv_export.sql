-- The cleaned listings after a trip through CSV, which cannot tell empty text from null.
-- uses: clean_listings
SELECT
    * EXCLUDE (
        itemid, seller_sellerid, seller_storeid, seller_storetitle, service_desc, service_id, service_title,
        shippingfrom, shippingto, shipping_id, title
    ),
    nullif(COLUMNS([
        'itemid', 'seller_sellerid', 'seller_storeid', 'seller_storetitle', 'service_desc', 'service_id',
        'service_title', 'shippingfrom', 'shippingto', 'shipping_id', 'title'
    ]), '')
FROM clean_listings
