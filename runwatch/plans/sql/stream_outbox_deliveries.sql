-- The files that carry each pair of message id and address.
SELECT
    doc ->> 'messageId' AS message_id,
    lower(trim(address, ' ')) AS email,
    min(written_time) AS first_written_time,
    count(DISTINCT file_path) AS file_count
FROM (SELECT *, unnest(emails) AS address FROM messages)
WHERE kind = 'failure' AND list_contains(string_keys, 'messageId') AND email <> ''
GROUP BY ALL
