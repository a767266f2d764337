-- The unread listings in pages of five.
WITH unread AS (
    SELECT row_seq, itemid, row_number() OVER (ORDER BY row_seq) - 1 AS earlier
    FROM listings
    WHERE row_seq > ALL (SELECT last_seq FROM load_marks WHERE job_name = 'incremental_extract')
)
SELECT
    row_seq, itemid, earlier // 5 + 1 AS page_no, (earlier % 5 + 1)::INTEGER AS page_pos,
    max(row_seq) OVER (PARTITION BY earlier // 5) AS next_cursor
FROM unread
