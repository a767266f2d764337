-- Every two offers of different sellers with seven tenths of their title words in common.
-- uses: current_offers
WITH worded AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS word_count
    FROM (
        SELECT DISTINCT
            itemid, seller_sellerid, min_promotionprice,
            lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) AS word
        FROM current_offers
    )
)
SELECT
    a.itemid AS itemid_a, b.itemid AS itemid_b, a.min_promotionprice AS price_a, b.min_promotionprice AS price_b,
    count(*) / (any_value(a.word_count + b.word_count) - count(*)) AS similarity
FROM worded AS a
JOIN worded AS b ON a.word = b.word AND a.itemid < b.itemid AND a.seller_sellerid <> b.seller_sellerid
GROUP BY itemid_a, itemid_b, price_a, price_b
HAVING similarity >= 0.7
