-- The ledger rows of two polls, each under the files that had been uploaded by then.
WITH polls(load_time) AS (
    VALUES (TIMESTAMPTZ '2024-12-04 07:00:00+00'), (TIMESTAMPTZ '2024-12-05 00:00:00+00')
),
owners AS (
    SELECT load_time, task_name, team
    FROM sheet_lines
    JOIN uploads USING (file_name, uploaded_time)
    JOIN polls ON uploaded_time <= load_time AND coalesce(replaced_time > load_time, true)
    WHERE NOT regexp_matches(line_text, '[\r\n]') AND regexp_matches(line_text, '[^\s\pZ]')
),
due AS (
    SELECT load_time, query_id, database_name, schema_name, task_name, completed_ms AS completed_time, team
    FROM unreported u JOIN owners ON name = task_name
    WHERE local_date = (load_time AT TIME ZONE 'America/Los_Angeles')::DATE
      AND u.completed_time <= load_time
      AND (length(query_id) > 50 OR length(error_code) > 10
           OR length(task_name) > 200 OR length(sp_name) > 200) IS NOT TRUE
)
SELECT * FROM due
QUALIFY query_id IS NULL OR load_time = min(load_time) OVER (PARTITION BY query_id)
