-- What three daily checks do about each watched graph.
WITH checks(check_time, local_date) AS (
    VALUES (TIMESTAMPTZ '2024-12-02 07:00:00+00', DATE '2024-12-01'),
           (TIMESTAMPTZ '2024-12-03 07:00:00+00', DATE '2024-12-02'),
           (TIMESTAMPTZ '2024-12-04 07:00:00+00', DATE '2024-12-03')
),
counted AS (
    SELECT
        g.root_task_id, c.local_date, day,
        EXISTS (
            SELECT 1 FROM notices n WHERE n.root_task_id = g.root_task_id AND n.local_date = c.local_date
        ) AS announced,
        (
            SELECT count(*) FROM successes s
            WHERE s.root_task_id = g.root_task_id AND s.local_date = c.local_date
              AND s.completed_time <= c.check_time
        ) AS success_count
    FROM watched_graphs g, (checks c LEFT JOIN workdays w ON w.local_date = c.local_date)
)
SELECT
    root_task_id, local_date, day,
    if(announced, 0, success_count) AS run_count,
    CASE WHEN day IS NULL THEN 'NOT_DUE'
         WHEN announced THEN 'ALREADY_SENT'
         WHEN run_count < 8 THEN 'IN_PROGRESS'
         WHEN run_count = 8 THEN 'SENT'
         ELSE 'OVER_COUNT' END AS status,
    CASE WHEN status NOT IN ('NOT_DUE', 'SENT')
         THEN 'Already Mail sent for ' || day || local_date
              || ' | Or Task in progress with Count: ' || run_count || '/8' END AS message
FROM counted
