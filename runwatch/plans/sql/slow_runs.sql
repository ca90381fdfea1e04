-- The successes that took over three times their task's lower median.
WITH timed AS (
    SELECT DISTINCT
        database_name, schema_name, name, query_start_time, completed_time,
        epoch_us(completed_time) - epoch_us(query_start_time) AS duration
    FROM runs
    WHERE is_success AND completed_time >= query_start_time
),
medians AS (
    SELECT database_name, schema_name, name, list_sort(list(duration))[(count(*) + 1) // 2] AS median
    FROM timed
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT timed.* EXCLUDE (duration), duration / 1e6 AS duration_seconds, median / 1e6 AS median_seconds
FROM timed JOIN medians USING (database_name, schema_name, name)
WHERE duration > 3 * median
