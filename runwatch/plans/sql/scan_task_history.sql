-- The run log.
SELECT * FROM task_history
