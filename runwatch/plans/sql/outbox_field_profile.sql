-- The top-level keys and value types of the exported messages.
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS files FROM json_files WHERE doc IS NOT NULL
)
SELECT
    kind,
    entry.key AS field_name,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
         WHEN entry.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(entry.type)
         ELSE 'number' END AS value_type,
    count(*) AS file_count,
    count(*) / max(files) AS file_share,
    min(written_time) AS first_written_time,
    max(written_time) AS last_written_time
FROM objects, json_each(doc) AS entry
GROUP BY ALL
