-- The offers beyond their category's fences.
-- uses: current_offers
WITH priced AS (
    SELECT itemid, catid, min_price FROM current_offers WHERE catid IS NOT NULL AND min_price > 0
), quartiles AS (
    SELECT catid, prices[(len(prices) + 3) // 4] AS q1, prices[(3 * len(prices) + 3) // 4] AS q3
    FROM (SELECT catid, list(min_price ORDER BY min_price) AS prices FROM priced GROUP BY catid)
)
SELECT
    *,
    CASE
        WHEN min_price < q1 / ((q3 / q1) * (q3 / q1)) THEN 'low'
        WHEN min_price > q3 * ((q3 / q1) * (q3 / q1)) THEN 'high'
    END AS side
FROM priced JOIN quartiles USING (catid)
WHERE side IS NOT NULL
