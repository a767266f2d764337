-- The search document of each accepted delivery.
-- uses: stream_search_documents
SELECT document.* EXCLUDE (msg_partition, msg_offset)
FROM listing_messages JOIN stream_search_documents AS document USING (msg_partition, msg_offset)
