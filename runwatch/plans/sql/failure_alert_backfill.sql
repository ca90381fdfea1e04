-- Every unreported failure once per team, numbered within its local date.
SELECT
    local_date,
    row_number() OVER (
        PARTITION BY local_date
        ORDER BY query_id NULLS LAST, database_name, schema_name, task_name, completed_ms, team
    ) AS id,
    query_id, database_name, schema_name, task_name, completed_ms AS completed_time, team
FROM (
    SELECT DISTINCT local_date, query_id, database_name, schema_name, task_name, completed_ms, team
    FROM alerts
    WHERE completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
)
