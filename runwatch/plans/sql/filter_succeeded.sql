-- The successes of the watched graphs.
SELECT * FROM task_history SEMI JOIN watched_graphs USING (root_task_id)
WHERE database_name = 'PRD_MART' AND schema_name = 'PLANNING' AND state = 'SUCCEEDED'
