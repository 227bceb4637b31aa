SELECT query_id, msg_id, (epoch_us(registered_at) - epoch_us(arrived_at)) // 1000 AS age_ms
FROM match_all_terms JOIN register_queries USING (query_id) JOIN parse_documents USING (msg_id)
WHERE NOT is_live AND age_ms < 3600000
