-- The tasks and teams downstream of each task that has broken.
WITH RECURSIVE reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT task_id, task_id, 0
    FROM task_definitions
    SEMI JOIN (SELECT * FROM runs WHERE is_error) USING (database_name, schema_name, name)
    UNION ALL
    SELECT DISTINCT r.origin, target, r.hops + 1
    FROM reached r
    JOIN links ON source = r.node
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.node = target
)
SELECT
    origin AS task_id,
    count(DISTINCT node) - 1 AS downstream_tasks,
    max(hops) AS max_hops,
    list_sort(list_distinct(list(CASE WHEN hops > 0 THEN team END))) AS downstream_teams
FROM reached JOIN task_definitions d ON d.task_id = node LEFT JOIN mapping USING (name)
GROUP BY origin
