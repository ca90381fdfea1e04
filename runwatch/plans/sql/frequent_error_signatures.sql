-- The signatures behind at least half a percent of all errors.
SELECT signature, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM runs
WHERE is_error AND signature IS NOT NULL
GROUP BY signature
QUALIFY 200 * estimated_rows >= total_rows
