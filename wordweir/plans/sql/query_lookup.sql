SELECT query_id, query_text, min(acted_at) AS first_submitted_at,
       count(DISTINCT user_id) AS n_users,
       query_id IN (SELECT query_id FROM register_queries) AS is_registered
FROM submit_user_queries
WHERE accepted
GROUP BY query_id, query_text
