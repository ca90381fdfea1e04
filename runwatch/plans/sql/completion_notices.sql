-- The notices of one completion check.
SELECT
    root_task_id, local_date, day,
    max(completed_ms) AS completed_time,
    count(*) AS count_task,
    TIMESTAMPTZ '2024-12-04 07:00:00+00' AS load_time
FROM unannounced
WHERE local_date = DATE '2024-12-03' AND completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
GROUP BY ALL
HAVING count_task = 8
