-- The correlations of the values and of their mean ranks, for every two measures.
-- uses: current_offers
WITH measures AS (
    SELECT unnest([
        'min_promotionprice', 'reviews_averagestarrate', 'reviews_count', 'sales',
        'seller_storerating', 'shippingoutdays', 'wishcount'
    ]) AS measure
), known AS (
    SELECT itemid, measure, amount
    FROM current_offers
    UNPIVOT (amount FOR measure IN (
        min_promotionprice, reviews_averagestarrate, reviews_count, sales,
        seller_storerating, shippingoutdays, wishcount
    ))
    WHERE amount > 0
), points AS (
    SELECT
        a.measure AS measure_a, b.measure AS measure_b, a.amount AS x, b.amount AS y,
        rank() OVER (PARTITION BY measure_a, measure_b ORDER BY x)
            + (count(*) OVER (PARTITION BY measure_a, measure_b, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY measure_a, measure_b ORDER BY y)
            + (count(*) OVER (PARTITION BY measure_a, measure_b, y) - 1) / 2 AS rank_y
    FROM known AS a JOIN known AS b ON a.itemid = b.itemid AND a.measure < b.measure
)
SELECT
    measure_a, measure_b, count(x) AS item_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM (
    SELECT a.measure AS measure_a, b.measure AS measure_b
    FROM measures AS a JOIN measures AS b ON a.measure < b.measure
)
LEFT JOIN points USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
