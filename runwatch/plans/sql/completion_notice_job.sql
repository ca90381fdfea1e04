-- The ledger rows of one completion check.
SELECT
    (SELECT coalesce(max(id), 0) FROM success_ledger) + row_number() OVER (ORDER BY root_task_id) AS id,
    day,
    max(completed_ms) AS completed_time,
    count(*) AS count_task,
    TIMESTAMPTZ '2024-12-04 07:00:00+00' AS load_time,
    root_task_id
FROM unannounced
WHERE local_date = DATE '2024-12-03' AND completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
GROUP BY root_task_id, day
HAVING count(*) = 8
