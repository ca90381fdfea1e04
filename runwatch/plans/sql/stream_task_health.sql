-- Each task's last success, last failure and failures since that success.
WITH outcomes AS (
    SELECT
        *,
        max(completed_time) FILTER (is_success) OVER (PARTITION BY database_name, schema_name, name)
            AS last_success_time
    FROM runs
    WHERE (is_failure OR is_success) AND completed_time IS NOT NULL
)
SELECT
    database_name, schema_name, name, last_success_time,
    max(completed_time) FILTER (is_failure) AS last_failure_time,
    count(DISTINCT completed_time) FILTER ((completed_time <= last_success_time) IS NOT TRUE)
        AS open_failures,
    if(open_failures > 0, 'FAILING', 'HEALTHY') AS health
FROM outcomes
GROUP BY database_name, schema_name, name, last_success_time
