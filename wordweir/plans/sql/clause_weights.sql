SELECT query_id, clause_no, occur, coalesce(sum(frequency), 0)::BIGINT AS weight
FROM compile_clauses
LEFT JOIN (SELECT token, count(*) AS frequency FROM document_tokens GROUP BY ALL) USING (token)
GROUP BY ALL
