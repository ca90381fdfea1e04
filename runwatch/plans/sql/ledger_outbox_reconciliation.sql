-- The tasks and UTC dates whose ledger rows and message ids differ in number.
WITH recorded AS (
    SELECT
        (load_time AT TIME ZONE 'UTC')::DATE AS send_date, database_name, schema_name, task_name,
        count(*) AS row_count
    FROM failure_ledger
    WHERE COLUMNS(['load_time', 'database_name', 'schema_name', 'task_name']) IS NOT NULL
    GROUP BY ALL
),
exported AS (
    SELECT
        (written_time AT TIME ZONE 'UTC')::DATE AS send_date,
        doc ->> 'dbName' AS database_name,
        doc ->> 'schemaName' AS schema_name,
        doc ->> 'taskName' AS task_name,
        count(DISTINCT doc ->> 'messageId') AS id_count
    FROM messages
    WHERE kind = 'failure' AND list_has_all(string_keys, ['messageId', 'dbName', 'schemaName', 'taskName'])
    GROUP BY ALL
)
SELECT
    send_date, database_name, schema_name, task_name,
    coalesce(row_count, 0) AS ledger_rows,
    coalesce(id_count, 0) AS message_count,
    if(ledger_rows > message_count, 'not_sent', 'not_recorded') AS finding
FROM recorded FULL JOIN exported USING (send_date, database_name, schema_name, task_name)
WHERE ledger_rows <> message_count
