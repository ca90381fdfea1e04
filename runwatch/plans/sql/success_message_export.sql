-- The messages for all unannounced month starts.
SELECT
    root_task_id,
    local_date,
    emails,
    'SuccessMessage' AS success_message,
    day || ' Updated4' AS message_type,
    caption AS task_name,
    '2024-12-03 23:00:00.000' AS timestamp_text
FROM unannounced
WHERE completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
GROUP BY root_task_id, local_date, emails, day, caption
HAVING count(*) = 8
