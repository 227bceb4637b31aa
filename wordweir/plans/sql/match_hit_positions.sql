SELECT query_id, msg_id, pos, token, bool_or(occur = 'must') AS is_required
FROM live_matches
JOIN compile_clauses USING (query_id)
JOIN analyze_documents USING (msg_id, token)
GROUP BY ALL
