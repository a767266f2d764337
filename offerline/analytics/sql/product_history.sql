-- Each run of an item's listings with the same title and flags.
-- uses: clean_listings
WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY itemid ORDER BY row_seq)
            - row_number() OVER (PARTITION BY itemid, title, available, sku_isbulk ORDER BY row_seq) AS run
    FROM clean_listings
    WHERE itemid IS NOT NULL
), runs AS (
    SELECT itemid, title, available, sku_isbulk, min(row_seq) AS from_seq, count(*) AS listing_rows
    FROM placed
    GROUP BY itemid, title, available, sku_isbulk, run
)
SELECT *, row_number() OVER item AS version_no, lead(from_seq) OVER item AS to_seq
FROM runs
WINDOW item AS (PARTITION BY itemid ORDER BY from_seq)
