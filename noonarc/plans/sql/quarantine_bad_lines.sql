SELECT line_id, upload_id, site_id, file_name, line_no, line_text, reason,
       CASE WHEN reason = 'bad_number' THEN list_position(numbers, NULL) END AS field_no
FROM classified_lines
WHERE reason IS NOT NULL
