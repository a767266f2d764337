-- Each out-of-stock message with the item's first available message in the next 24 hours.
-- uses: decode_messages
SELECT *, (epoch_us(restocked_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds
FROM (
    SELECT gone.msg_partition, gone.msg_offset, gone.itemid, gone.sent_at, min(back.sent_at) AS restocked_at
    FROM decode_messages AS gone
    LEFT JOIN (FROM decode_messages WHERE available) AS back
        ON back.itemid = gone.itemid AND back.sent_at > gone.sent_at AND back.sent_at <= gone.sent_at + INTERVAL 24 HOUR
    WHERE gone.itemid IS NOT NULL AND NOT gone.available
    GROUP BY ALL
)
