-- Every message with its payload as a JSON object, or null if it is none.
-- uses: topic_source
SELECT msg_partition, msg_offset, sent_at, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS payload
FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS parsed FROM topic_source)
