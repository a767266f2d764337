-- Lost, repeated and late messages per shard.
WITH ordered AS (
    SELECT
        msg_partition, msg_offset, count(*) AS deliveries,
        msg_offset - lag(msg_offset) OVER shard AS step,
        max(epoch_us(sent_at)) OVER shard - epoch_us(sent_at) AS delay_micros
    FROM listing_messages
    GROUP BY msg_partition, msg_offset, sent_at
    WINDOW shard AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT
    msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
    (sum(deliveries) - messages)::BIGINT AS extra_copies,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (delay_micros > 600000000) AS late_messages,
    max(delay_micros) // 1000000 AS max_delay_seconds
FROM ordered
GROUP BY msg_partition
