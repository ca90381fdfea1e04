-- The first hourly check of a workday that counts exactly eight successes.
WITH checks AS (
    SELECT
        root_task_id, local_date, day,
        (local_date + to_hours(hours)) AT TIME ZONE 'UTC' AS check_time,
        max(completed_ms) AS last_completed
    FROM unannounced, range(48) AS later(hours)
    WHERE check_time >= greatest(loaded_time, completed_time)
      AND (check_time AT TIME ZONE 'America/Los_Angeles')::DATE = local_date
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT
    root_task_id, local_date, day,
    arg_min(last_completed, check_time) AS completed_time,
    min(check_time) AS load_time
FROM checks
GROUP BY ALL
