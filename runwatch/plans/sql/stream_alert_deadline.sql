-- Each failed run with its first ledger entry within twelve hours.
SELECT
    f.query_id,
    completed_ms AS completed_time,
    min(load_time) AS alert_time,
    alert_time IS NULL AS deadline_missed
FROM failures f
LEFT JOIN failure_ledger l
  ON l.query_id = f.query_id AND load_time BETWEEN completed_ms AND completed_ms + INTERVAL 12 HOUR
WHERE f.query_id IS NOT NULL AND completed_ms IS NOT NULL
GROUP BY f.query_id, completed_ms
