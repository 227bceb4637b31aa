SELECT query_id,
       CASE WHEN is_unseen IS NULL THEN 'no_clauses'
            WHEN n_matches > 0 THEN 'registered_too_late'
            WHEN is_unseen THEN 'unseen_word'
            ELSE 'never_together' END AS reason,
       n_matches AS n_earlier_matches
FROM query_hit_counts
LEFT JOIN (
    SELECT query_id,
           bool_or(occur = 'must' AND weight = 0) OR bool_and(occur = 'should') AS is_unseen
    FROM clause_weights
    GROUP BY ALL) USING (query_id)
WHERE n_live = 0
