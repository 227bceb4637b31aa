SELECT query_id,
       count(msg_id) FILTER (by_all AND by_min) AS n_both,
       count(msg_id) FILTER (by_min IS NULL) AS n_only_all_terms,
       count(msg_id) FILTER (by_all IS NULL) AS n_only_min_terms,
       n_only_all_terms = 0 AND n_only_min_terms = 0 AS agrees
FROM register_queries
LEFT JOIN (
    FROM (SELECT query_id, msg_id, true AS by_all FROM match_all_terms)
    FULL JOIN (SELECT query_id, msg_id, true AS by_min FROM match_min_terms)
    USING (query_id, msg_id)) USING (query_id)
GROUP BY query_id
