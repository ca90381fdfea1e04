-- Each skipped task of an attempt, followed upstream to the nearest cause.
WITH RECURSIVE tasks AS (
    SELECT graph_run_id, attempt_number, task_id AS node, bool_or(state <> 'SKIPPED') AS is_cause
    FROM runs JOIN task_definitions USING (database_name, schema_name, name)
    WHERE is_failure AND graph_run_id IS NOT NULL AND attempt_number IS NOT NULL
    GROUP BY ALL
),
upstream(graph_run_id, attempt_number, task_id, node, is_cause, hops)
USING KEY (graph_run_id, attempt_number, task_id, node) AS (
    SELECT graph_run_id, attempt_number, node, node, false, 0 FROM tasks WHERE NOT is_cause
    UNION ALL
    SELECT DISTINCT u.graph_run_id, u.attempt_number, u.task_id, t.node, t.is_cause, u.hops + 1
    FROM upstream u
    JOIN links ON target = u.node
    JOIN tasks t
      ON t.graph_run_id = u.graph_run_id AND t.attempt_number = u.attempt_number AND t.node = source
    ANTI JOIN recurring.upstream known
      ON known.graph_run_id = u.graph_run_id AND known.attempt_number = u.attempt_number
     AND known.task_id = u.task_id AND known.node = t.node
    WHERE NOT u.is_cause
)
SELECT
    graph_run_id, attempt_number, task_id,
    first(node ORDER BY hops, node) FILTER (is_cause) AS cause_task_id,
    min(hops) FILTER (is_cause) AS hops
FROM upstream
GROUP BY graph_run_id, attempt_number, task_id
