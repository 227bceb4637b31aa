SELECT query_id, count(*) AS n_matches, count(DISTINCT file_name) AS n_files
FROM (SELECT query_id, line_id, file_name,
             count(DISTINCT clause_no) FILTER (occur = 'must') AS n_must
      FROM compile_clauses JOIN feed_tokens USING (token)
      GROUP BY ALL)
JOIN (SELECT query_id, count(DISTINCT clause_no) FILTER (occur = 'must') AS n_must
      FROM compile_clauses
      GROUP BY ALL) USING (query_id, n_must)
GROUP BY query_id
