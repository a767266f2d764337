-- Each listing whose lowest promotion price differs from the item's listing before.
-- uses: clean_listings
SELECT *, (new_price - old_price) / old_price * 100 AS change_percent
FROM (
    SELECT
        row_seq, itemid, min_promotionprice AS new_price,
        lag(row_seq) OVER item AS previous_seq,
        lag(min_promotionprice) OVER item AS old_price,
        new_price < min(min_promotionprice) OVER (item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS new_low
    FROM clean_listings
    WHERE itemid IS NOT NULL AND min_promotionprice > 0
    WINDOW item AS (PARTITION BY itemid ORDER BY row_seq)
)
WHERE new_price <> old_price
