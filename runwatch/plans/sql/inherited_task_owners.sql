-- From each unmapped task outwards to the nearest mapped ones.
WITH RECURSIVE owned AS (
    SELECT DISTINCT task_id AS node, team FROM task_definitions JOIN mapping USING (name)
),
reached(task_id, node, hops) USING KEY (task_id, node) AS (
    SELECT task_id, task_id, 0 FROM task_definitions ANTI JOIN mapping USING (name)
    UNION ALL
    SELECT DISTINCT r.task_id, target, r.hops + 1
    FROM reached r
    JOIN (SELECT source, target FROM links UNION SELECT target, source FROM links) ON source = r.node
    ANTI JOIN owned ON owned.node = r.node
    ANTI JOIN recurring.reached known ON known.task_id = r.task_id AND known.node = target
),
nearest AS (
    SELECT *, min(hops) FILTER (team IS NOT NULL) OVER (PARTITION BY task_id) AS fewest
    FROM reached LEFT JOIN owned USING (node)
)
SELECT task_id, fewest AS hops, list_sort(list_distinct(list(CASE WHEN hops = fewest THEN team END))) AS teams
FROM nearest
GROUP BY task_id, fewest
