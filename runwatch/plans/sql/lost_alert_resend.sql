-- The teams and contents with ledger rows that no exported message covers.
WITH entries AS (
    SELECT
        team, emails, load_time,
        list_transform(
            [database_name, schema_name, task_name, sp_name, error_code,
             regexp_replace(error_message, '[^a-zA-Z, ._]+', '', 'g')],
            lambda field: coalesce(field, 'null')
        ) AS content
    FROM failure_ledger JOIN team_routes USING (team)
    WHERE load_time IS NOT NULL
),
exported AS (
    SELECT
        emails, written_time,
        doc ->> ['dbName', 'schemaName', 'taskName', 'spName', 'errorCode', 'errorMessage'] AS content
    FROM messages
    WHERE kind = 'failure'
      AND list_has_all(string_keys, ['dbName', 'schemaName', 'taskName', 'spName', 'errorCode', 'errorMessage'])
)
SELECT
    team, content[1] AS db_name, content[2] AS schema_name, content[3] AS task_name, content[4] AS sp_name,
    content[5] AS error_code, content[6] AS error_message, emails,
    count(*) AS lost_rows,
    md5(to_json([team] || content || [epoch_us(max(load_time))::VARCHAR]))::UUID::VARCHAR AS message_id
FROM entries e
ANTI JOIN exported x
  ON x.content = e.content AND x.written_time >= e.load_time AND list_has_all(x.emails, e.emails)
GROUP BY team, content, emails
