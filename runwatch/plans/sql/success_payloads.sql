-- The JSON messages of one completion check.
SELECT
    root_task_id,
    json_object(
        'emails', emails,
        'successMessage', 'SuccessMessage',
        'messageType', day || ' Updated4',
        'taskName', caption,
        'timestamp', '2024-12-03 23:00:00.000'
    )::VARCHAR AS payload
FROM unannounced
WHERE local_date = DATE '2024-12-03' AND completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
GROUP BY root_task_id, emails, day, caption
HAVING count(*) = 8
