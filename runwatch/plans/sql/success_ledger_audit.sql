-- Each recorded notice against the calendar and the run log.
WITH counted AS (
    SELECT
        n.*,
        w.day AS calendar_day,
        (
            SELECT count(DISTINCT name) FROM successes s
            WHERE s.root_task_id = n.root_task_id AND s.local_date = n.local_date
              AND s.completed_time <= n.load_time
        ) AS tasks_done
    FROM notices n LEFT JOIN workdays w ON w.local_date = n.local_date
)
SELECT
    id, local_date, tasks_done,
    CASE WHEN root_task_id IS NULL OR completed_time IS NULL OR load_time IS NULL THEN 'incomplete'
         WHEN id > min(id) OVER (PARTITION BY root_task_id, local_date) THEN 'repeat'
         WHEN (day = calendar_day) IS NOT TRUE THEN 'wrong_day'
         WHEN tasks_done = 0 THEN 'no_runs'
         WHEN tasks_done < 8 THEN 'premature'
         ELSE 'ok' END AS verdict
FROM counted
