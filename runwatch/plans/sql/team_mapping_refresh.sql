-- The normalised lines of each file's newest upload.
SELECT file_name, task_name, fields[2] AS db_schema, team
FROM sheet_lines JOIN uploads USING (file_name, uploaded_time)
WHERE replaced_time IS NULL
  AND NOT regexp_matches(line_text, '[\r\n]')
  AND regexp_matches(line_text, '[^\s\pZ]')
