-- The tasks that each root reaches, one link at a time.
WITH RECURSIVE reached(root_id, task_id, hops) USING KEY (root_id, task_id) AS (
    SELECT task_id, task_id, 0 FROM task_definitions WHERE task_id NOT IN (SELECT target FROM links)
    UNION ALL
    SELECT DISTINCT r.root_id, target, r.hops + 1
    FROM reached r
    JOIN links ON source = r.task_id
    ANTI JOIN recurring.reached known ON known.root_id = r.root_id AND known.task_id = target
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS graph_size FROM reached
