-- The messages for all unreported failures.
SELECT
    coalesce(emails, []) AS emails,
    coalesce(error_code, 'null') AS error_code,
    coalesce(signature, 'null') AS error_message,
    message_id,
    'TASK FAILED' AS message_type,
    database_name AS db_name,
    schema_name,
    task_name,
    coalesce(sp_name, 'null') AS sp_name,
    '2024-12-03 23:00:00.000 Los Angeles, USA' AS timestamp_text
FROM alerts LEFT JOIN team_routes USING (team)
WHERE completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
