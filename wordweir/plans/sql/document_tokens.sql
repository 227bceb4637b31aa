SELECT DISTINCT msg_id, token, is_stop FROM analyze_documents
