-- The successes of each watched graph, ranked from the newest.
SELECT
    root_task_id,
    rank() OVER (PARTITION BY root_task_id ORDER BY completed_time DESC NULLS LAST) AS recency_rank,
    query_id, name, database_name, schema_name, state, completed_time, scheduled_time
FROM successes JOIN watched_graphs USING (root_task_id)
