SELECT query_no, clause_no, msg_id, count(*)::INT AS n_occurrences, min(first_pos) AS first_pos
FROM phrase_placings
WHERE origin = 'structured' AND coalesce(distance, 0) <= 0
GROUP BY ALL
