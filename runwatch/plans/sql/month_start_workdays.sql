-- Each month's first two workdays, gaps and conflicts.
SELECT
    year(local_date)::INT AS calendar_year,
    month(local_date)::INT AS calendar_month,
    min(local_date) FILTER (workday = '1') AS wd1_date,
    min(local_date) FILTER (workday = '2') AS wd2_date,
    count(DISTINCT local_date) FILTER (workday = '1') AS wd1_candidates,
    count(DISTINCT local_date) FILTER (workday = '2') AS wd2_candidates,
    max(day(last_day(local_date))) - count(DISTINCT local_date) AS missing_days,
    count(DISTINCT local_date) FILTER (NOT regexp_full_match(workday, '[1-9]|[12][0-9]|3[01]'))
        AS bad_ordinal_days
FROM calendar
GROUP BY ALL
