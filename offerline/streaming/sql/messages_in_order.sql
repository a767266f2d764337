-- The decoded messages as an extract, positioned by time, shard and offset.
-- uses: decode_messages
SELECT *, row_number() OVER (ORDER BY sent_at, msg_partition, msg_offset) AS row_seq FROM decode_messages
