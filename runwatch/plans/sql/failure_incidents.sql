-- A task's failures, grouped by the first success after them.
WITH failed AS (
    SELECT DISTINCT database_name, schema_name, name, completed_time
    FROM runs
    WHERE is_failure AND completed_time IS NOT NULL
)
SELECT
    f.database_name, f.schema_name, f.name,
    min(f.completed_time) AS first_failed_time,
    max(f.completed_time) AS last_failed_time,
    count(*) AS failure_count,
    s.completed_time AS recovered_time,
    (epoch_us(recovered_time) - epoch_us(first_failed_time)) / 1e6 AS recovery_seconds
FROM failed f
ASOF LEFT JOIN (SELECT * FROM runs WHERE is_success AND completed_time IS NOT NULL) s
  ON s.database_name = f.database_name AND s.schema_name = f.schema_name AND s.name = f.name
 AND f.completed_time < s.completed_time
GROUP BY f.database_name, f.schema_name, f.name, s.completed_time
