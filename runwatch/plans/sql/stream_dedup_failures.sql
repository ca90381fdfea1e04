-- The failed runs that were loaded less than 48 hours after they completed.
SELECT DISTINCT query_id, database_name, schema_name, name, state, completed_time
FROM runs
WHERE is_failure AND loaded_time >= completed_time AND loaded_time < completed_time + INTERVAL 48 HOUR
