SELECT rank_no, w1, w2, count(msg_id) AS n_documents
FROM ranked_pairs
LEFT JOIN (SELECT rank_no, msg_id
           FROM mined_clauses JOIN document_tokens USING (token)
           WHERE corpus = 'posts'
           GROUP BY rank_no, msg_id, n_clauses
           HAVING count(DISTINCT clause_no) = n_clauses) USING (rank_no)
WHERE corpus = 'posts'
GROUP BY ALL
