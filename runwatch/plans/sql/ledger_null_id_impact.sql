-- Each day's new failures under the null-safe rule and under NOT IN.
WITH entries AS (
    SELECT query_id, (load_time AT TIME ZONE 'America/Los_Angeles')::DATE AS since FROM failure_ledger
),
checked AS (
    SELECT
        local_date,
        NOT EXISTS (
            SELECT 1 FROM ledger_matches m
            WHERE m.row_no = f.row_no
              AND (m.load_time AT TIME ZONE 'America/Los_Angeles')::DATE <= f.local_date
        ) AS is_safe_new,
        query_id NOT IN (SELECT query_id FROM entries WHERE since <= f.local_date) AS is_strict_new,
        EXISTS (SELECT 1 FROM entries WHERE query_id IS NULL AND since <= f.local_date) AS blocked
    FROM failures f
    WHERE local_date IS NOT NULL
)
SELECT
    local_date,
    count(*) AS failed_rows,
    count(*) FILTER (is_safe_new) AS safe_new_rows,
    count(*) FILTER (is_strict_new) AS strict_new_rows,
    blocked
FROM checked
GROUP BY ALL
