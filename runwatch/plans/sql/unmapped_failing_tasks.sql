-- The failing tasks without a mapping row.
SELECT
    *,
    EXISTS (
        SELECT 1 FROM team_mapping_raw
        WHERE regexp_replace(upper(c1), '[ \t\xA0]', '', 'g')
            = regexp_replace(upper(name), '[ \t\xA0]', '', 'g')
    ) AS near_match
FROM (
    SELECT database_name, schema_name, name, count(*) AS failed_rows, max(completed_time) AS last_failed_time
    FROM failures ANTI JOIN mapping USING (name)
    GROUP BY ALL
)
