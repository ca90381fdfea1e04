-- The first notice of each graph and date all of whose notices may be lost.
WITH recorded AS (
    SELECT
        id, root_task_id, local_date, emails, upper(day) || ' Updated4' AS message_type, caption AS task_name,
        strftime(load_time AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g') AS timestamp_text,
        count(*) OVER (PARTITION BY emails, message_type, task_name, timestamp_text) AS row_count
    FROM notices JOIN watched_graphs USING (root_task_id)
    WHERE day IS NOT NULL AND completed_time IS NOT NULL AND load_time IS NOT NULL
),
exported AS (
    SELECT
        emails, doc ->> 'messageType' AS message_type, doc ->> 'taskName' AS task_name,
        doc ->> 'timestamp' AS timestamp_text, count(*) AS file_count
    FROM messages
    WHERE kind = 'success' AND list_has_all(string_keys, ['messageType', 'taskName', 'timestamp'])
    GROUP BY ALL
)
SELECT root_task_id, local_date, emails, message_type, task_name, timestamp_text
FROM recorded LEFT JOIN exported USING (emails, message_type, task_name, timestamp_text)
WINDOW notice AS (PARTITION BY root_task_id, local_date)
QUALIFY bool_and(coalesce(file_count, 0) < row_count) OVER notice AND id = min(id) OVER notice
