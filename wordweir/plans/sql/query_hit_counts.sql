SELECT query_id, count(msg_id) AS n_matches, count(msg_id) FILTER (is_live) AS n_live
FROM register_queries LEFT JOIN match_all_terms USING (query_id)
GROUP BY ALL
