-- Each seller's runs of messages with pauses of at most thirty minutes.
-- uses: decode_messages
WITH marked AS (
    SELECT *, coalesce(sent_at - lag(sent_at) OVER sent > INTERVAL 30 MINUTE, true) AS opens
    FROM decode_messages
    WHERE seller_sellerid IS NOT NULL
    WINDOW sent AS (PARTITION BY seller_sellerid ORDER BY sent_at)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY seller_sellerid ORDER BY sent_at) AS session_no FROM marked
)
SELECT
    seller_sellerid, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    count(*) AS messages, count(DISTINCT itemid) AS item_count
FROM numbered
GROUP BY seller_sellerid, session_no
