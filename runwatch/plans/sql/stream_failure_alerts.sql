-- Every unreported failure once per team, with its recipients.
SELECT DISTINCT
    query_id, database_name, schema_name, task_name, completed_ms AS completed_time, team,
    coalesce(emails, []) AS emails
FROM alerts LEFT JOIN team_routes USING (team)
WHERE completed_ms IS NOT NULL
