-- Each day's ten items with the greatest rise in sales.
-- uses: stream_enrich
WITH gains AS (
    SELECT
        sent_at::DATE AS sent_date, itemid, count(*) AS messages,
        last(sales ORDER BY sent_at, msg_partition, msg_offset)
            - first(sales ORDER BY sent_at, msg_partition, msg_offset) AS units_gained
    FROM stream_enrich
    WHERE itemid IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY sent_date ORDER BY units_gained DESC, itemid))::INTEGER AS trend_rank
FROM gains
WHERE units_gained > 0
QUALIFY trend_rank <= 10
