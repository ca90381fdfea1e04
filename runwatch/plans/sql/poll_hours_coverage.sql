-- Every failure tried against every pair of poll hours.
WITH visible AS (
    SELECT completed_time, local_date, greatest(completed_time, min(loaded_time)) AT TIME ZONE 'UTC' AS since
    FROM failures
    WHERE completed_time IS NOT NULL
    GROUP BY database_name, schema_name, name, completed_time, local_date
),
delays AS (
    SELECT list_transform(
        list_transform(
            range(24),
            lambda h: (since::DATE + to_hours(h + if(since::DATE + to_hours(h) < since, 24, 0)))
                AT TIME ZONE 'UTC'
        ),
        lambda poll: {
            'seconds': (epoch_us(poll) - epoch_us(completed_time)) / 1e6,
            'same_day': (poll AT TIME ZONE 'America/Los_Angeles')::DATE = local_date
        }
    ) AS by_hour
    FROM visible
),
schedules AS (
    SELECT first_hour::INT AS first_hour, unnest(range(first_hour + 1, 24))::INT AS second_hour
    FROM range(23) AS hours(first_hour)
),
outcomes AS (
    SELECT first_hour, second_hour, least(by_hour[first_hour + 1], by_hour[second_hour + 1]) AS poll
    FROM schedules LEFT JOIN delays ON true
)
SELECT
    first_hour, second_hour,
    count(*) FILTER (poll.same_day) AS caught,
    count(*) FILTER (NOT poll.same_day) AS missed,
    avg(poll.seconds) FILTER (poll.same_day) AS mean_delay_seconds
FROM outcomes
GROUP BY ALL
