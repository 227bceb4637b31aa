SELECT line_id, file_name, line_no,
       regexp_replace(line_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
FROM text_lines
