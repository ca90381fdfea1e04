-- The runs seen executing that finished over an hour later, or never.
WITH spans AS (
    SELECT
        database_name, schema_name, name, scheduled_time,
        min(query_start_time) FILTER (state = 'EXECUTING') AS started_time,
        min(completed_time) AS completed_time
    FROM task_history
    GROUP BY ALL
)
SELECT *, if(completed_time IS NULL, 'unfinished', 'overran') AS finding
FROM spans
WHERE started_time IS NOT NULL
  AND (completed_time IS NULL OR completed_time > started_time + INTERVAL 1 HOUR)
