-- The ten procedures of each schema with the most errors.
WITH codes AS (
    SELECT database_name, schema_name, sp_name, error_code, count(*) AS errors
    FROM runs
    WHERE is_error AND sp_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    database_name, schema_name,
    (row_number() OVER (PARTITION BY database_name, schema_name ORDER BY sum(errors) DESC, sp_name))::INT
        AS failure_rank,
    sp_name,
    sum(errors)::BIGINT AS failed_rows,
    first(error_code ORDER BY errors DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error_code
FROM codes
GROUP BY database_name, schema_name, sp_name
QUALIFY failure_rank <= 10
