-- The fields of each delivery.
-- uses: decode_messages
SELECT decoded.* EXCLUDE (sent_at)
FROM listing_messages JOIN decode_messages AS decoded USING (msg_partition, msg_offset)
