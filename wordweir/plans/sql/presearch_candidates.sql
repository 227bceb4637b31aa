SELECT query_id, n_candidates, n_matches, n_matches / nullif(n_candidates, 0) AS hit_rate
FROM (SELECT query_id, count(DISTINCT msg_id) AS n_candidates
      FROM select_anchor_clauses
      JOIN compile_clauses USING (query_id, clause_no)
      LEFT JOIN document_tokens USING (token)
      GROUP BY ALL)
JOIN query_hit_counts USING (query_id)
