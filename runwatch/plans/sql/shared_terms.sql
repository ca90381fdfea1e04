-- Terms that the other statements in this folder use. It is put in front of each of them.
WITH runs AS (
    SELECT
        *,
        row_number() OVER () AS row_no,
        (completed_time AT TIME ZONE 'America/Los_Angeles')::DATE AS local_date,
        date_trunc('millisecond', completed_time) AS completed_ms,
        nullif(split_part(query_text, '.', -1), '') AS sp_name,
        regexp_replace(error_message, '[^a-zA-Z, ._]+', '', 'g') AS signature,
        state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED') IS TRUE AS is_failure,
        state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED') IS TRUE AS is_error,
        (state = 'SUCCEEDED') IS TRUE AS is_success
    FROM task_history
),
failures AS (
    SELECT * FROM runs
    WHERE is_failure
      AND database_name IN ('PRD_MART', 'PRD_CORE')
      AND schema_name IN ('PLANNING', 'DELIVERY')
),
ledger_matches AS (
    SELECT f.row_no, l.load_time FROM failures f JOIN failure_ledger l USING (query_id)
    UNION ALL
    SELECT f.row_no, l.load_time
    FROM failures f
    JOIN failure_ledger l
      ON l.database_name = f.database_name AND l.schema_name = f.schema_name
     AND l.task_name = f.name AND date_trunc('millisecond', l.completed_time) = f.completed_ms
    WHERE f.query_id IS NULL AND l.query_id IS NULL
),
unreported AS (
    SELECT * FROM failures ANTI JOIN ledger_matches USING (row_no)
),
mapping AS (
    SELECT *, upper(trim(c1, ' ')) AS name, if(c3 = 'logistics', 'logistics', 'planning') AS team
    FROM team_mapping_raw
),
alerts AS (
    SELECT
        u.*,
        name AS task_name,
        team,
        [query_id, database_name, schema_name, name, team, sp_name, error_code,
         replace(error_message, '''', ''), epoch_ms(completed_ms)::VARCHAR] AS identity,
        row_number() OVER (PARTITION BY identity) AS copy_no,
        md5(to_json(identity || [copy_no::VARCHAR]))::UUID::VARCHAR AS message_id
    FROM unreported u JOIN mapping USING (name)
),
todays_alerts AS (
    SELECT * FROM alerts
    WHERE local_date = DATE '2024-12-03'
      AND completed_time <= TIMESTAMPTZ '2024-12-04 07:00:00+00'
      AND (length(query_id) > 50 OR length(error_code) > 10
           OR length(task_name) > 200 OR length(sp_name) > 200) IS NOT TRUE
),
calendar AS (
    SELECT try_cast(calendar_date AS DATE) AS local_date, workday
    FROM workday_calendar
    WHERE strftime(local_date, '%Y-%m-%d') = calendar_date AND year(local_date) BETWEEN 1 AND 9999
),
workdays AS (
    SELECT local_date, 'WD' || min(workday) AS day
    FROM (
        SELECT workday, min(local_date) AS local_date
        FROM calendar
        WHERE workday IN ('1', '2')
        GROUP BY workday, year(local_date), month(local_date)
    )
    GROUP BY ALL
),
successes AS (
    SELECT * FROM runs WHERE is_success AND database_name = 'PRD_MART' AND schema_name = 'PLANNING'
),
workday_successes AS (
    SELECT * FROM successes JOIN workdays USING (local_date) JOIN watched_graphs USING (root_task_id)
),
notices AS (
    SELECT *, (completed_time AT TIME ZONE 'America/Los_Angeles')::DATE AS local_date
    FROM success_ledger
),
unannounced AS (
    SELECT * FROM workday_successes ANTI JOIN notices USING (root_task_id, local_date)
),
sheet_lines AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields,
        upper(trim(fields[1], ' ')) AS task_name,
        if(fields[3] = 'logistics', 'logistics', 'planning') AS team
    FROM mapping_uploads
    WHERE regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
),
uploads AS (
    SELECT
        *,
        row_number() OVER in_order AS upload_no,
        lead(uploaded_time) OVER in_order AS replaced_time
    FROM (SELECT DISTINCT file_name, uploaded_time FROM mapping_uploads)
    WINDOW in_order AS (PARTITION BY file_name ORDER BY uploaded_time)
),
json_files AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM outbox_files
),
messages AS (
    SELECT
        *,
        list_filter(json_keys(doc), lambda k: json_type(doc, '/' || k) = 'VARCHAR') AS string_keys,
        CASE WHEN json_type(doc, '$.emails') = 'ARRAY'
              AND list_has_all(['VARCHAR'], json_type(doc, '$.emails[*]'))
             THEN json_extract_string(doc, '$.emails[*]') END AS emails
    FROM json_files
),
sent_notices AS (
    SELECT
        file_path,
        emails,
        doc ->> 'taskName' AS caption,
        split_part(doc ->> 'messageType', ' ', 1) AS day,
        try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S.%g') AS wall_time,
        wall_time AT TIME ZONE 'America/Los_Angeles' AS later,
        later - INTERVAL 1 HOUR AS earlier,
        -- Of a wall time that occurs twice, the earlier instant counts.
        CASE WHEN strftime(wall_time, '%Y-%m-%d %H:%M:%S.%g') = (doc ->> 'timestamp')
             THEN if(earlier AT TIME ZONE 'America/Los_Angeles' = wall_time, earlier, later) END AS sent_time
    FROM messages
    WHERE kind = 'success'
      AND emails IS NOT NULL
      AND list_has_all(string_keys, ['successMessage', 'messageType', 'taskName', 'timestamp'])
),
links AS (
    SELECT DISTINCT source, target
    FROM (SELECT unnest(predecessors) AS source, task_id AS target FROM task_definitions)
    WHERE source IN (SELECT task_id FROM task_definitions)
)
