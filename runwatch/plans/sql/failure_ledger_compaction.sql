-- The first-written ledger row of each run and team.
SELECT *, count(*) OVER alert AS copies
FROM failure_ledger
WINDOW alert AS (PARTITION BY query_id, database_name, schema_name, task_name, completed_time, team)
QUALIFY 1 = row_number() OVER (
    alert ORDER BY load_time NULLS LAST, id NULLS LAST, sp_name NULLS LAST,
                   error_code NULLS LAST, error_message NULLS LAST
)
