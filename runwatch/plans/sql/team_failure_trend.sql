-- Each team's runs per scheduled date, and its failure rate over seven days.
WITH outcomes AS (
    SELECT database_name, schema_name, name, scheduled_time, bool_or(is_failure) AS failed
    FROM runs
    WHERE is_failure OR is_success
    GROUP BY ALL
),
days AS (
    SELECT
        coalesce(team, 'unmapped') AS team,
        (scheduled_time AT TIME ZONE 'America/Los_Angeles')::DATE AS local_date,
        count(*) AS finished_runs,
        count(*) FILTER (failed) AS failed_runs
    FROM outcomes LEFT JOIN (SELECT DISTINCT name, team FROM mapping) USING (name)
    GROUP BY ALL
)
SELECT *, sum(failed_runs) OVER week / sum(finished_runs) OVER week AS failure_rate_7d
FROM days
WINDOW week AS (PARTITION BY team ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING)
