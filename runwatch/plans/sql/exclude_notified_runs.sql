-- The failures that the ledger does not hold.
SELECT
    query_id, database_name, schema_name, name AS task_name, sp_name, error_code,
    replace(error_message, '''', '') AS error_message,
    completed_ms AS completed_time,
    TIMESTAMPTZ '2024-12-04 07:00:00+00' AS load_time,
    count(*) AS copies
FROM unreported
GROUP BY ALL
