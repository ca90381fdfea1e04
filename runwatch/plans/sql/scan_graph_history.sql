-- The rows of the watched graphs.
SELECT * FROM task_history SEMI JOIN watched_graphs USING (root_task_id)
