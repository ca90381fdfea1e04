-- Finished and failed runs per task, schema and database, and overall.
WITH outcomes AS (
    SELECT database_name, schema_name, name, scheduled_time, bool_or(is_failure) AS failed
    FROM runs
    WHERE is_failure OR is_success
    GROUP BY ALL
)
SELECT
    CASE WHEN database_name IS NULL THEN 'total'
         WHEN schema_name IS NULL THEN 'database'
         WHEN name IS NULL THEN 'schema'
         ELSE 'task' END AS scope_level,
    database_name, schema_name, name,
    count(*) AS finished_runs,
    count(*) FILTER (failed) AS failed_runs,
    failed_runs / finished_runs AS failure_rate
FROM outcomes
GROUP BY ROLLUP (database_name, schema_name, name)
HAVING count(*) > 0
