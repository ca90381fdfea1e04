-- Failures by error code and signature.
SELECT
    error_code, signature,
    count(*) AS failed_rows,
    count(DISTINCT (database_name, schema_name, name)) AS task_count,
    min(completed_time) AS first_seen_time,
    max(completed_time) AS last_seen_time,
    first_seen_time > max(last_seen_time) OVER () - INTERVAL 168 HOUR AS is_new
FROM runs
WHERE is_failure AND completed_time IS NOT NULL
GROUP BY error_code, signature
