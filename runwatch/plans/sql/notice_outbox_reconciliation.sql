-- The send times, captions and labels whose ledger rows and files differ in number.
WITH recorded AS (
    SELECT
        strftime(load_time AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g') AS timestamp_text,
        caption, upper(day) AS day, count(*) AS row_count
    FROM success_ledger JOIN watched_graphs USING (root_task_id)
    WHERE load_time IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
exported AS (
    SELECT doc ->> 'timestamp' AS timestamp_text, caption, day, count(*) AS file_count
    FROM sent_notices JOIN json_files USING (file_path)
    GROUP BY ALL
)
SELECT
    timestamp_text, caption, day,
    coalesce(row_count, 0) AS ledger_rows,
    coalesce(file_count, 0) AS message_count,
    CASE WHEN ledger_rows > message_count THEN 'not_sent'
         WHEN ledger_rows > 0 THEN 'possible_copy'
         ELSE 'not_recorded' END AS finding
FROM recorded FULL JOIN exported USING (timestamp_text, caption, day)
WHERE ledger_rows <> message_count
