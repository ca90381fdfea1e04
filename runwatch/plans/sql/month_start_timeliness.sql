-- When a watched graph's eighth task was done, and when it was announced.
WITH tasks AS (
    SELECT root_task_id, local_date, day, name, min(completed_time) AS done
    FROM workday_successes
    GROUP BY ALL
),
ready AS (
    SELECT root_task_id, local_date, day, list_sort(list(done))[8] AS ready_time
    FROM tasks
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT *, (epoch_us(notice_time) - epoch_us(ready_time)) / 1e6 AS notice_delay_seconds
FROM ready
LEFT JOIN (SELECT root_task_id, local_date, min(load_time) AS notice_time FROM notices GROUP BY ALL)
USING (root_task_id, local_date)
