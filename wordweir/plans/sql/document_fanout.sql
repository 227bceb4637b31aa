SELECT msg_id, coalesce(n_matches, 0) AS n_matches, first_query_id,
       coalesce(n_alerts, 0) AS n_alerts, coalesce(n_users, 0) AS n_users
FROM parse_documents
LEFT JOIN (SELECT msg_id, count(*) AS n_matches,
                  first(query_id ORDER BY registered_at, query_id) AS first_query_id
           FROM live_matches JOIN register_queries USING (query_id)
           GROUP BY ALL) USING (msg_id)
LEFT JOIN (SELECT msg_id, count(*) AS n_alerts, count(DISTINCT user_id) AS n_users
           FROM route_alerts
           GROUP BY ALL) USING (msg_id)
