-- From the last task of each graph run back along the predecessors that finished last.
WITH RECURSIVE finishes AS (
    SELECT graph_run_id, task_id, name, min(completed_time) AS finish
    FROM runs
    JOIN watched_graphs USING (root_task_id)
    JOIN task_definitions USING (database_name, schema_name, name)
    WHERE is_success AND graph_run_id IS NOT NULL AND completed_time IS NOT NULL
    GROUP BY ALL
),
walk AS (
    (
        SELECT DISTINCT ON (graph_run_id) * FROM finishes ORDER BY graph_run_id, finish DESC, task_id
    )
    UNION ALL
    (
        SELECT DISTINCT ON (f.graph_run_id) f.*
        FROM walk w
        JOIN links ON target = w.task_id
        JOIN finishes f ON f.graph_run_id = w.graph_run_id AND f.task_id = source AND f.finish < w.finish
        ORDER BY f.graph_run_id, f.finish DESC, f.task_id
    )
)
SELECT
    graph_run_id,
    list(name ORDER BY finish) AS task_path,
    count(*)::INT AS path_length,
    max(finish) AS finish_time
FROM walk
GROUP BY ALL
