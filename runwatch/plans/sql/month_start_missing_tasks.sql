-- The tasks of a watched graph without a success on a first or second workday.
WITH watched AS (
    SELECT * FROM runs JOIN watched_graphs USING (root_task_id)
    WHERE database_name = 'PRD_MART' AND schema_name = 'PLANNING'
),
days AS (
    SELECT root_task_id, local_date, day, count(*) FILTER (is_success) AS success_rows
    FROM watched JOIN workdays USING (local_date)
    GROUP BY ALL
)
SELECT
    root_task_id, local_date, day,
    list(name ORDER BY name) AS missing_tasks,
    success_rows,
    success_rows = 8 AS gate_passes
FROM days
JOIN (SELECT DISTINCT root_task_id, name FROM watched) USING (root_task_id)
ANTI JOIN successes USING (root_task_id, local_date, name)
GROUP BY ALL
