-- Each listing's reasons to be dropped, and its values that cleaning cannot read.
-- uses: parsed_listings
WITH checked AS (
    SELECT
        row_seq, itemid, (shippingfrom || shippingto || sku_price || sku_promotionprice) IS NULL AS dropped,
        unnest([
            ('no_origin', shippingfrom, shippingfrom IS NULL),
            ('no_destination', shippingto, shippingto IS NULL),
            ('no_price', sku_price, sku_price IS NULL),
            ('no_promotion', sku_promotionprice, sku_promotionprice IS NULL),
            ('bad_price', sku_price, price_min IS NULL OR sku_price LIKE '% - %' AND price_max IS NULL),
            (
                'bad_promotion', sku_promotionprice,
                promotionprice_min IS NULL OR sku_promotionprice LIKE '% - %' AND promotionprice_max IS NULL
            ),
            ('bad_sales', sales, NOT regexp_matches(sales, '[0-9]')),
            (
                'bad_package', packagedetail,
                coalesce(package_weight, package_length, package_height, package_width) IS NULL
            )
        ]) AS finding
    FROM parsed_listings
)
SELECT row_seq, finding[1] AS problem, itemid, finding[2] AS raw_text, dropped
FROM checked
WHERE finding[3] AND (problem LIKE 'no%' OR raw_text IS NOT NULL)
