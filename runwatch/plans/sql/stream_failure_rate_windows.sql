-- The one-hour windows, one every 15 minutes, in which a schema had a failure.
SELECT
    database_name, schema_name,
    (time_bucket(INTERVAL 15 MINUTE, completed_time AT TIME ZONE 'UTC') - to_minutes(minutes))
        AT TIME ZONE 'UTC' AS window_start,
    count(*) AS finished_rows,
    count(*) FILTER (is_failure) AS failed_rows,
    failed_rows / finished_rows AS failure_rate
FROM runs, unnest([0, 15, 30, 45]) AS earlier(minutes)
WHERE (is_failure OR is_success) AND completed_time IS NOT NULL
GROUP BY database_name, schema_name, window_start
HAVING failed_rows > 0
