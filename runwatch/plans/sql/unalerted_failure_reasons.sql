-- The failed runs that are not in the ledger, and why.
WITH missed AS (
    SELECT
        query_id, database_name, schema_name, name, completed_time, local_date,
        min(loaded_time) AS first_loaded_time
    FROM unreported
    WHERE completed_time IS NOT NULL
    GROUP BY ALL
),
last_polls AS (
    SELECT local_date, max(poll_time) AS last_poll
    FROM (
        SELECT local_date, (local_date + to_hours(hours)) AT TIME ZONE 'UTC' AS poll_time
        FROM missed, unnest([0, 7, 24, 31]) AS later(hours)
    )
    WHERE (poll_time AT TIME ZONE 'America/Los_Angeles')::DATE = local_date
    GROUP BY ALL
)
SELECT
    missed.* EXCLUDE (local_date),
    CASE WHEN NOT EXISTS (SELECT 1 FROM mapping WHERE mapping.name = missed.name) THEN 'unmapped'
         WHEN last_poll < completed_time THEN 'after_last_poll'
         WHEN last_poll < first_loaded_time THEN 'loaded_late'
         WHEN query_id IS NULL THEN 'no_query_id'
         ELSE 'not_recorded' END AS reason
FROM missed JOIN last_polls USING (local_date)
