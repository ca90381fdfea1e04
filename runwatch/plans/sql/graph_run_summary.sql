-- Each run of a graph over all its attempts.
SELECT
    graph_run_id,
    count(DISTINCT name) AS task_count,
    count(DISTINCT name) FILTER (is_success) AS succeeded_tasks,
    count(DISTINCT name) FILTER (is_failure) AS failed_tasks,
    count(DISTINCT attempt_number) AS attempt_count,
    min(scheduled_time) AS first_scheduled_time,
    max(completed_time) AS last_completed_time,
    CASE WHEN count(DISTINCT name) FILTER (is_success OR is_failure) > succeeded_tasks THEN 'FAILED'
         WHEN task_count > succeeded_tasks THEN 'OPEN'
         WHEN failed_tasks > 0 THEN 'RECOVERED'
         ELSE 'CLEAN' END AS outcome
FROM runs
WHERE graph_run_id IS NOT NULL
GROUP BY graph_run_id
