-- The rows of the run log per local date and verdict.
SELECT
    local_date,
    CASE WHEN state IN ('SCHEDULED', 'EXECUTING') THEN 'unfinished'
         WHEN NOT (is_success OR is_failure) THEN 'unknown_state'
         WHEN completed_time IS NULL THEN 'no_completion'
         WHEN completed_time < query_start_time THEN 'ends_before_start'
         ELSE 'valid' END AS verdict,
    count(*) AS row_count,
    count(*) FILTER (query_id IS NULL) AS null_id_rows
FROM runs
GROUP BY ALL
