-- The unbroken series of a file's uploads that list a task with a team.
WITH listings AS (
    SELECT DISTINCT file_name, task_name, team, uploaded_time, upload_no, replaced_time
    FROM sheet_lines JOIN uploads USING (file_name, uploaded_time)
    WHERE task_name <> ''
),
series AS (
    SELECT
        *,
        upload_no - row_number() OVER (PARTITION BY file_name, task_name, team ORDER BY upload_no) AS gaps
    FROM listings
)
SELECT
    file_name, task_name, team,
    min(uploaded_time) AS valid_from,
    last(replaced_time ORDER BY upload_no) AS valid_to,
    count(*) AS upload_count
FROM series
GROUP BY file_name, task_name, team, gaps
