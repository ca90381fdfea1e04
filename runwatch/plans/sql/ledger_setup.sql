-- The records of both ledgers by their first over-long column.
WITH outcomes AS (
    SELECT
        'failure' AS ledger,
        CASE WHEN length(query_id) > 50 THEN 'query_id'
             WHEN length(database_name) > 200 THEN 'database_name'
             WHEN length(schema_name) > 200 THEN 'schema_name'
             WHEN length(task_name) > 200 THEN 'task_name'
             WHEN length(sp_name) > 200 THEN 'sp_name'
             WHEN length(error_code) > 10 THEN 'error_code'
             WHEN length(team) > 200 THEN 'team'
             ELSE 'loaded' END AS outcome,
        completed_time
    FROM failure_ledger
    UNION ALL
    SELECT 'success', if(length(day) > 100, 'day', 'loaded'), completed_time FROM success_ledger
)
SELECT
    ledger, outcome,
    count(*) AS row_count,
    date_trunc('millisecond', max(completed_time)) AS last_completed_time
FROM outcomes
GROUP BY ALL
