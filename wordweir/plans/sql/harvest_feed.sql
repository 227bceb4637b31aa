SELECT line_id, file_name, line_text || chr(10) AS payload
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM feed_lines)
WHERE json_type(doc) = 'OBJECT'
  AND list_contains(json_keys(doc), 'text')
  AND json_extract_string(doc, '$.lang') = 'en'
