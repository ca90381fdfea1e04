-- The ledger rows of one poll.
SELECT
    row_number() OVER (
        ORDER BY query_id NULLS LAST, database_name, schema_name, task_name, completed_ms, team,
                 sp_name NULLS LAST, error_code NULLS LAST, md5(replace(error_message, '''', '')) NULLS LAST
    ) AS id,
    query_id, database_name, schema_name, task_name, sp_name, error_code,
    replace(error_message, '''', '') AS error_message,
    completed_ms AS completed_time,
    team,
    TIMESTAMPTZ '2024-12-04 07:00:00+00' AS load_time
FROM todays_alerts
