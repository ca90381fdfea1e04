-- The tasks of each watched graph against the eight that the completion check expects.
WITH RECURSIVE members(root_task_id, task_id) AS (
    SELECT task_id, task_id FROM task_definitions WHERE task_id NOT IN (SELECT target FROM links)
    UNION
    SELECT root_task_id, target FROM members JOIN links ON source = task_id
)
SELECT
    root_task_id, caption,
    count(task_id) AS graph_size,
    count(*) FILTER (database_name = 'PRD_MART' AND schema_name = 'PLANNING') AS counted_tasks,
    CASE WHEN graph_size = 0 THEN 'not_a_root'
         WHEN counted_tasks = 0 THEN 'out_of_scope'
         WHEN counted_tasks < 8 THEN 'too_few'
         WHEN counted_tasks > 8 THEN 'too_many'
         ELSE 'ok' END AS verdict
FROM watched_graphs LEFT JOIN members USING (root_task_id) LEFT JOIN task_definitions USING (task_id)
GROUP BY root_task_id, caption
