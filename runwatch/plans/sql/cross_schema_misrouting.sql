-- The failing tasks and teams for which no mapping row names the task's own schema.
WITH tasks AS (
    SELECT database_name, schema_name, name, count(*) AS failed_rows FROM failures GROUP BY ALL
),
places AS (
    SELECT name, team, coalesce(upper(trim(c2, ' ')), '') AS place FROM mapping
)
SELECT database_name, schema_name, name, team, list_sort(list(DISTINCT place)) AS mapped_places, failed_rows
FROM tasks JOIN places USING (name)
GROUP BY ALL
HAVING NOT bool_or(place IN ('', database_name || '.' || schema_name))
