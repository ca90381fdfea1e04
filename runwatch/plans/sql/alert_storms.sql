-- Bursts of five or more failures of a graph, at most 30 minutes apart.
WITH events AS (
    SELECT DISTINCT root_task_id, name, completed_time
    FROM runs
    WHERE is_failure AND root_task_id IS NOT NULL AND completed_time IS NOT NULL
),
paced AS (
    SELECT *, lag(completed_time) OVER (PARTITION BY root_task_id ORDER BY completed_time) AS previous
    FROM events
),
bursts AS (
    SELECT
        *,
        count(*) FILTER (completed_time > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY root_task_id ORDER BY completed_time) AS burst
    FROM paced
)
SELECT
    root_task_id,
    min(completed_time) AS first_time,
    max(completed_time) AS last_time,
    count(*) AS failure_count,
    count(DISTINCT name) AS task_count
FROM bursts
GROUP BY root_task_id, burst
HAVING count(*) >= 5
