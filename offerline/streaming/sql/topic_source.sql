-- Every message once.
SELECT DISTINCT ON (msg_partition, msg_offset) * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at)
FROM listing_messages
