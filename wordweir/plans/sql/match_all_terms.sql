SELECT query_id, msg_id, registered_at <= arrived_at AS is_live
FROM (SELECT query_id, msg_id, count(DISTINCT clause_no) FILTER (occur = 'must') AS n_must
      FROM compile_clauses JOIN document_tokens USING (token)
      GROUP BY ALL)
JOIN (SELECT query_id, count(DISTINCT clause_no) FILTER (occur = 'must') AS n_must
      FROM compile_clauses
      GROUP BY ALL) USING (query_id, n_must)
JOIN register_queries USING (query_id)
JOIN parse_documents USING (msg_id)
