-- The missed notices of graphs with at least eight different tasks, continuing the ledger's ids.
SELECT
    (SELECT coalesce(max(id), 0) FROM success_ledger)
        + row_number() OVER (ORDER BY local_date, root_task_id) AS id,
    day,
    max(completed_ms) AS completed_time,
    count(DISTINCT name) AS count_task,
    TIMESTAMPTZ '2024-12-04 07:00:00+00' AS load_time,
    root_task_id
FROM unannounced
WHERE completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
GROUP BY root_task_id, local_date, day
HAVING count(DISTINCT name) >= 8
