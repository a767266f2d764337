-- Each selling offer by its place in the cumulative sales.
-- uses: current_offers
SELECT
    itemid, sales, sales_rank, so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - sales) * 5 < total * 4 THEN 'A'
        WHEN (so_far - sales) * 20 < total * 19 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        itemid, sales, row_number() OVER best AS sales_rank,
        sum(sales) OVER best AS so_far, sum(sales) OVER () AS total
    FROM current_offers
    WHERE sales > 0
    WINDOW best AS (ORDER BY sales DESC, itemid)
)
