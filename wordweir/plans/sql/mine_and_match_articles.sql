SELECT rank_no, w1, w2, n, count(doc_id) AS n_documents
FROM ranked_pairs
LEFT JOIN (SELECT rank_no, doc_id
           FROM mined_clauses
           JOIN (SELECT DISTINCT doc_id, unnest(regexp_extract_all(
                     lower(text), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*')) AS token
                 FROM documents) USING (token)
           WHERE corpus = 'articles'
           GROUP BY rank_no, doc_id, n_clauses
           HAVING count(DISTINCT clause_no) = n_clauses) USING (rank_no)
WHERE corpus = 'articles'
GROUP BY ALL
