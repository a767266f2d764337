-- Every listing with the numbers that its texts hold, null where they hold none.
WITH pieces AS (
    SELECT
        *,
        list_transform(
            [
                split_part(sku_price, ' - ', 1), split_part(sku_price, ' - ', 2),
                split_part(sku_promotionprice, ' - ', 1), split_part(sku_promotionprice, ' - ', 2),
                replace(sales, ',', ''), sales
            ],
            lambda piece: CASE
                WHEN regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(TRY_CAST(piece AS DOUBLE))
                THEN TRY_CAST(piece AS DOUBLE)
            END
        ) AS numbers,
        TRY_CAST(regexp_replace(sales, '[^0-9]', '', 'g') AS DOUBLE) AS digits,
        TRY_CAST(regexp_replace(replace(packagedetail, '''', '"'), 'None|True|False', 'null', 'g') AS JSON) AS package
    FROM listings
)
SELECT
    * EXCLUDE (numbers, digits, package),
    numbers[1] AS price_min,
    numbers[2] AS price_max,
    numbers[3] AS promotionprice_min,
    numbers[4] AS promotionprice_max,
    numbers[5] AS sales_without_commas,
    numbers[6] AS sales_as_written,
    CASE WHEN isfinite(digits) THEN digits ELSE 0 END AS sales_from_digits,
    TRY_CAST((package -> 'weight')::VARCHAR AS DOUBLE) AS package_weight,
    TRY_CAST((package -> 'length')::VARCHAR AS DOUBLE) AS package_length,
    TRY_CAST((package -> 'height')::VARCHAR AS DOUBLE) AS package_height,
    TRY_CAST((package -> 'width')::VARCHAR AS DOUBLE) AS package_width
FROM pieces
