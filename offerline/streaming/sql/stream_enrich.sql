-- Each accepted message with its id and the figures derived from it.
-- uses: row_id, enriched_listings with decode_messages as listings
SELECT * EXCLUDE (readable)
FROM enriched_listings JOIN (SELECT DISTINCT * FROM row_id) USING (msg_partition, msg_offset)
