-- The task names with repeated mapping rows or a label that is no team.
WITH entries AS (
    SELECT
        name AS task_name,
        count(*) AS mapping_rows,
        count(DISTINCT team) AS team_count,
        count(*) FILTER (c3 IS NULL OR c3 NOT IN ('logistics', 'planning')) AS fallback_rows,
        (SELECT count(*) FROM failures f WHERE f.name = m.name) AS failed_rows
    FROM mapping m
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT *, failed_rows * (mapping_rows - team_count) AS redundant_alerts
FROM entries
WHERE mapping_rows > 1 OR fallback_rows > 0
