-- The teams listed for a task when it broke, and now.
WITH broken AS (
    SELECT DISTINCT database_name, schema_name, name, completed_time
    FROM runs
    WHERE is_error AND completed_time IS NOT NULL
),
listings AS (
    SELECT task_name AS name, team, uploaded_time, replaced_time
    FROM sheet_lines JOIN uploads USING (file_name, uploaded_time)
    WHERE task_name <> ''
),
owners AS (
    SELECT
        database_name, schema_name, name, completed_time,
        list_sort(list_distinct(list(
            CASE WHEN uploaded_time <= completed_time
                  AND (replaced_time IS NULL OR completed_time < replaced_time) THEN team END
        ))) AS teams_then,
        list_sort(list_distinct(list(CASE WHEN replaced_time IS NULL THEN team END))) AS teams_now
    FROM broken LEFT JOIN listings USING (name)
    GROUP BY ALL
)
SELECT *, teams_then <> teams_now AS owner_changed FROM owners
