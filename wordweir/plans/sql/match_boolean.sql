SELECT query_no, msg_id, count(*) FILTER (occur = 'should')::INT AS n_should_hits
FROM (SELECT DISTINCT origin, query_no, clause_no, msg_id
      FROM clause_tokens JOIN document_tokens USING (token))
JOIN effective_clauses USING (origin, query_no, clause_no)
ANTI JOIN (FROM all_clauses WHERE kind IS DISTINCT FROM 'term') USING (origin, query_no)
WHERE origin = 'structured'
GROUP BY query_no, msg_id, n_must
HAVING count(*) FILTER (occur = 'must') = n_must AND NOT bool_or(occur = 'must_not')
