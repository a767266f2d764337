-- The id of each delivery.
SELECT
    msg_partition, msg_offset,
    regexp_replace(
        md5(concat_ws(':', '', topic, msg_partition, msg_offset)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})',
        '\1-\2-3\3-8\4-\5'
    ) AS id
FROM listing_messages
