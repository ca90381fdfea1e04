-- The unreported failures with their teams and addresses.
SELECT
    team,
    query_id, database_name, schema_name, name AS task_name, sp_name, error_code,
    replace(error_message, '''', '') AS error_message,
    completed_ms AS completed_time,
    TIMESTAMPTZ '2024-12-04 07:00:00+00' AS load_time,
    count(*) AS copies,
    coalesce(emails, []) AS emails
FROM alerts LEFT JOIN team_routes USING (team)
GROUP BY ALL
