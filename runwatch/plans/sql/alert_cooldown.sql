-- From each task's first failure on, always the first one at least six hours later.
WITH RECURSIVE failed AS (
    SELECT DISTINCT database_name, schema_name, name, completed_time
    FROM runs
    WHERE is_failure AND completed_time IS NOT NULL
),
sent AS (
    SELECT database_name, schema_name, name, min(completed_time) AS alert_time, 1::BIGINT AS alert_number
    FROM failed
    GROUP BY ALL
    UNION ALL
    SELECT database_name, schema_name, name, min(completed_time), alert_number + 1
    FROM sent JOIN failed USING (database_name, schema_name, name)
    WHERE completed_time >= alert_time + INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT
    sent.*,
    count(*) FILTER (completed_time > alert_time AND completed_time < alert_time + INTERVAL 6 HOUR)
        AS silenced_count
FROM sent JOIN failed USING (database_name, schema_name, name)
GROUP BY ALL
