-- The first message of each run of equal payloads with pauses of at most five minutes.
-- uses: topic_source
WITH marked AS (
    SELECT
        *,
        coalesce(sent_at - lag(sent_at) OVER sent <= INTERVAL 5 MINUTE, false) AS is_retry,
        row_number() OVER sent AS place,
        count(*) OVER (PARTITION BY msg_value) AS total
    FROM topic_source
    WHERE msg_value IS NOT NULL
    WINDOW sent AS (PARTITION BY msg_value ORDER BY sent_at, msg_partition, msg_offset)
)
SELECT
    msg_partition, msg_offset, sent_at,
    coalesce(lead(place) OVER (PARTITION BY msg_value ORDER BY place) - 1, total) - place AS retries
FROM marked
WHERE NOT is_retry
