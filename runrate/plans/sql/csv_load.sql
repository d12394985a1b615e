SELECT * EXCLUDE (line_no, line_text, reason)
FROM csv_rows
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
