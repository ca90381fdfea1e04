-- The tasks per error code and hour, against the 168 hours before.
WITH hours AS (
    SELECT
        error_code,
        date_trunc('hour', completed_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        count(DISTINCT (database_name, schema_name, name)) AS task_count
    FROM runs
    WHERE is_error AND error_code IS NOT NULL AND completed_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT h.*, coalesce(sum(b.task_count), 0) AS earlier
    FROM hours h
    LEFT JOIN hours b
      ON b.error_code = h.error_code
     AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR AND b.hour_start < h.hour_start
    GROUP BY ALL
)
SELECT
    error_code, hour_start, task_count,
    earlier / 168 AS baseline,
    task_count >= 3 AND 168 * task_count > 5 * earlier AS is_spike
FROM compared
