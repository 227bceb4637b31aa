SELECT DISTINCT query_id AS channel, msg_id, text, payload
FROM match_min_terms JOIN parse_documents USING (msg_id) JOIN document_messages USING (msg_id)
WHERE is_live
