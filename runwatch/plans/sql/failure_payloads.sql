-- The JSON messages of one poll.
SELECT json_object(
    'emails', coalesce(emails, []),
    'errorCode', coalesce(error_code, 'null'),
    'errorMessage', coalesce(signature, 'null'),
    'messageId', message_id,
    'messageType', 'TASK FAILED',
    'dbName', database_name,
    'schemaName', schema_name,
    'taskName', task_name,
    'spName', coalesce(sp_name, 'null'),
    'timestamp', '2024-12-03 23:00:00.000 Los Angeles, USA'
)::VARCHAR AS payload
FROM todays_alerts LEFT JOIN team_routes USING (team)
