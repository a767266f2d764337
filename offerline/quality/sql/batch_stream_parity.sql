-- Per category, the listings by which set of rules keeps them.
-- uses: clean_listings, search_backfill
SELECT
    raw.catid,
    CASE
        WHEN batch.row_seq IS NULL THEN 'neither'
        WHEN live.row_seq IS NULL THEN 'batch_only'
        WHEN batch.sales = live.sales THEN 'agree'
        ELSE 'sales_differ'
    END AS outcome,
    count(*) AS listing_rows,
    count(DISTINCT raw.itemid) AS item_count,
    count(*) / sum(count(*)) OVER (PARTITION BY raw.catid) AS row_share,
    max(abs(batch.sales - live.sales)) AS max_sales_gap
FROM listings AS raw
LEFT JOIN clean_listings AS batch ON batch.row_seq = raw.row_seq
LEFT JOIN search_backfill AS live ON live.row_seq = raw.row_seq
GROUP BY raw.catid, outcome
