-- The connected groups of each day's failing tasks.
WITH RECURSIVE failing AS (
    SELECT local_date, task_id, count(*) AS row_count, min(completed_time) AS first_time
    FROM runs JOIN task_definitions USING (database_name, schema_name, name)
    WHERE is_failure AND local_date IS NOT NULL
    GROUP BY ALL
),
connected(local_date, task_id, other) AS (
    SELECT local_date, task_id, task_id FROM failing
    UNION
    SELECT c.local_date, c.task_id, target
    FROM connected c
    JOIN (SELECT source, target FROM links UNION SELECT target, source FROM links) ON source = other
    JOIN failing f ON f.local_date = c.local_date AND f.task_id = target
)
SELECT
    local_date, group_task_id,
    count(*) AS task_count,
    sum(row_count)::BIGINT AS failed_rows,
    min(first_time) AS first_failed_time
FROM failing
JOIN (SELECT local_date, task_id, min(other) AS group_task_id FROM connected GROUP BY ALL)
USING (local_date, task_id)
GROUP BY ALL
