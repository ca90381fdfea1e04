-- The first three fields of each well-formed line.
SELECT file_name, uploaded_time, line_no, fields[1] AS c1, fields[2] AS c2, fields[3] AS c3
FROM sheet_lines
