-- The tasks that have been silent for longer than their longest gap.
WITH scheduled AS (
    SELECT
        database_name, schema_name, name, scheduled_time,
        bool_or(state = 'FAILED_AND_AUTO_SUSPENDED') IS TRUE AS suspended,
        lag(scheduled_time) OVER (PARTITION BY database_name, schema_name, name ORDER BY scheduled_time)
            AS previous
    FROM task_history
    WHERE scheduled_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
    GROUP BY database_name, schema_name, name, scheduled_time
)
SELECT
    database_name, schema_name, name,
    count(*) AS run_count,
    max(scheduled_time) AS last_scheduled_time,
    max(epoch_us(scheduled_time) - epoch_us(previous)) / 1e6 AS longest_gap_seconds,
    (epoch_us(TIMESTAMPTZ '2024-12-04 07:00:00+00') - epoch_us(last_scheduled_time)) / 1e6 AS silent_seconds,
    arg_max(suspended, scheduled_time) AS was_suspended
FROM scheduled
GROUP BY database_name, schema_name, name
HAVING run_count >= 3 AND silent_seconds > longest_gap_seconds
