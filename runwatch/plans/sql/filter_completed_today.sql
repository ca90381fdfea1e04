-- The failed rows from local midnight through the poll.
SELECT * FROM task_history
WHERE database_name IN ('PRD_MART', 'PRD_CORE') AND schema_name IN ('PLANNING', 'DELIVERY')
  AND state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
  AND (completed_time AT TIME ZONE 'America/Los_Angeles')::DATE = DATE '2024-12-03'
  AND completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
