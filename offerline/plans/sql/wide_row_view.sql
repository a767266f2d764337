-- The wide row of each accepted delivery.
-- uses: stream_wide_rows
SELECT wide.* EXCLUDE (msg_partition, msg_offset)
FROM listing_messages JOIN stream_wide_rows AS wide USING (msg_partition, msg_offset)
