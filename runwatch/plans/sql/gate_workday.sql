-- The successes of the watched graphs on first and second workdays.
SELECT root_task_id, local_date, day, query_id, name, completed_time FROM workday_successes
