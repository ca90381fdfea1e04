-- The failed rows in the scope of the failure poll.
SELECT * FROM task_history
WHERE database_name IN ('PRD_MART', 'PRD_CORE') AND schema_name IN ('PLANNING', 'DELIVERY')
  AND state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
