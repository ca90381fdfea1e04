-- The current row of each run.
SELECT
    database_name, schema_name, name, scheduled_time, query_id, state, completed_time, loaded_time,
    count(*) OVER run AS version_count
FROM task_history
WINDOW run AS (PARTITION BY database_name, schema_name, name, scheduled_time)
QUALIFY 1 = row_number() OVER (
    run ORDER BY completed_time IS NULL, loaded_time DESC, completed_time DESC,
                 state DESC NULLS LAST, query_id DESC NULLS LAST
)
