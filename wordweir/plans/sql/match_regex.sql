SELECT query_no, clause_no, msg_id, count(*)::INT AS n_tokens
FROM regex_fits JOIN document_tokens USING (token)
WHERE origin = 'structured'
GROUP BY ALL
