SELECT line_id, file_name, line_no,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(doc, '$.text') = 'VARCHAR' THEN 'ok'
            ELSE 'no_text' END AS status,
       CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.text') END AS text
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM feed_lines)
