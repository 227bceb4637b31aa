SELECT DISTINCT token FROM document_tokens WHERE NOT is_stop
