-- The flips between success and error of each task.
WITH outcomes AS (
    SELECT database_name, schema_name, name, completed_time, bool_or(is_error) AS failed
    FROM runs
    WHERE (is_error OR is_success) AND completed_time IS NOT NULL
    GROUP BY ALL
),
spelled AS (
    SELECT
        database_name, schema_name, name,
        string_agg(if(failed, 'F', 'S'), '' ORDER BY completed_time) AS word
    FROM outcomes
    GROUP BY ALL
)
SELECT
    database_name, schema_name, name,
    length(word) AS outcome_count,
    length(replace(word, 'S', '')) AS failure_count,
    len(regexp_extract_all(word, 'F+|S+')) - 1 AS flip_count,
    flip_count / (outcome_count - 1) AS flip_rate,
    length(list_max(regexp_extract_all(word, 'F+'))) AS longest_failure_streak
FROM spelled
WHERE flip_count > 0
