-- The number of alerts of one poll.
SELECT count(*) AS alert_count, 'Total Task Failed : ' || count(*) AS status_text FROM todays_alerts
