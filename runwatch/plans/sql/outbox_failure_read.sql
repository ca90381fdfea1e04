-- Every failure file, with its fields if it is valid.
WITH valid AS (
    SELECT
        file_path,
        emails,
        doc ->> 'errorCode' AS error_code,
        doc ->> 'errorMessage' AS error_message,
        doc ->> 'messageId' AS message_id,
        doc ->> 'messageType' AS message_type,
        doc ->> 'dbName' AS db_name,
        doc ->> 'schemaName' AS schema_name,
        doc ->> 'taskName' AS task_name,
        doc ->> 'spName' AS sp_name,
        doc ->> 'timestamp' AS timestamp_text
    FROM messages
    WHERE emails IS NOT NULL
      AND list_has_all(string_keys, ['errorCode', 'errorMessage', 'messageId', 'messageType',
                                     'dbName', 'schemaName', 'taskName', 'spName', 'timestamp'])
)
SELECT f.file_path, valid.file_path IS NOT NULL AS is_valid, valid.* EXCLUDE (file_path)
FROM outbox_files f LEFT JOIN valid ON valid.file_path = f.file_path
WHERE kind = 'failure'
