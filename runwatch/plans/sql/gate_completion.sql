-- The unannounced workdays on which a watched graph had exactly eight successes.
SELECT root_task_id, local_date, day, max(completed_ms) AS completed_time, count(*) AS count_task
FROM unannounced
GROUP BY ALL
HAVING count_task = 8
