-- The alerts of each poll: a run alerts in the first poll that sees one of its rows.
WITH seen AS (
    SELECT a.*, (local_date + to_hours(hours)) AT TIME ZONE 'UTC' AS poll_time
    FROM alerts a, unnest([0, 7, 24, 31]) AS later(hours)
    WHERE poll_time >= greatest(loaded_time, completed_time)
      AND (poll_time AT TIME ZONE 'America/Los_Angeles')::DATE = local_date
),
first_seen AS (
    SELECT * FROM seen
    QUALIFY poll_time = min(poll_time) OVER (
        PARTITION BY query_id,
            CASE WHEN query_id IS NULL THEN (database_name, schema_name, name, completed_ms) END
    )
)
SELECT
    poll_time,
    count(*) AS alert_count,
    count(*) FILTER (team = 'logistics') AS logistics_count,
    'Total Task Failed : ' || count(*) AS status_text
FROM first_seen
GROUP BY ALL
