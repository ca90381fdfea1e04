-- The mapping with cleaned names and teams.
SELECT name AS task_name, c2 AS db_schema, team FROM mapping
