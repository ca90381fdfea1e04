-- The successes per watched graph and first or second workday.
SELECT root_task_id, local_date, day, max(completed_ms) AS completed_time, count(*) AS count_task
FROM workday_successes
GROUP BY ALL
