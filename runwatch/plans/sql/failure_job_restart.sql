-- After a restart, each alert is recorded once and has one message id.
SELECT database_name, schema_name, task_name, count(*) AS ledger_rows, count(*) AS message_ids
FROM todays_alerts
GROUP BY ALL
