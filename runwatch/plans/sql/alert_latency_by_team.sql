-- Nearest-rank percentiles of the time from failure to ledger entry.
WITH weeks AS (
    SELECT
        team,
        date_trunc('week', completed_time AT TIME ZONE 'America/Los_Angeles')::DATE AS week_start,
        count(*) AS alert_count,
        list_sort(list((epoch_us(load_time) - epoch_us(completed_time)) / 1e6)) AS seconds
    FROM failure_ledger
    WHERE completed_time IS NOT NULL AND load_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    team, week_start, alert_count,
    seconds[(50 * alert_count + 99) // 100] AS median_seconds,
    seconds[(95 * alert_count + 99) // 100] AS p95_seconds,
    seconds[-1] AS max_seconds
FROM weeks
