SELECT DISTINCT msg_id, md5(doc) AS doc_id, json_extract_string(doc, '$.text') AS text, arrived_at
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM document_messages)
WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.text') = 'VARCHAR'
