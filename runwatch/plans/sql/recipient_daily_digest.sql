-- The alerts of each address and local date.
WITH addresses AS (
    SELECT team, unnest(list_distinct(emails)) AS email FROM team_routes
),
per_task AS (
    SELECT
        email, (load_time AT TIME ZONE 'America/Los_Angeles')::DATE AS local_date, task_name,
        count(*) AS alerts,
        max(completed_time) AS completed_time
    FROM failure_ledger JOIN addresses USING (team)
    WHERE load_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    email, local_date,
    sum(alerts)::BIGINT AS alert_count,
    count(task_name) AS task_count,
    coalesce(list(task_name ORDER BY alerts DESC, task_name) FILTER (task_name IS NOT NULL), [])[:5]
        AS top_tasks,
    max(completed_time) AS last_completed_time
FROM per_task
GROUP BY ALL
