SELECT line_id, file_name, line_no, line_text, reason
FROM csv_rows
WHERE reason IS NOT NULL
