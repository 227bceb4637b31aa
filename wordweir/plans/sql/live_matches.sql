SELECT query_id, msg_id, doc_id, text, arrived_at
FROM match_all_terms JOIN parse_documents USING (msg_id)
WHERE is_live
