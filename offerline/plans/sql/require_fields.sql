-- The listings that have a route and both price texts.
SELECT * FROM listings WHERE COLUMNS(['shippingfrom', 'shippingto', 'sku_price', 'sku_promotionprice']) IS NOT NULL
