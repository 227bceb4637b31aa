SELECT query_id, terms, min_match, min(arrived_at) AS registered_at,
       max(arrived_at) AS last_seen_at, count(DISTINCT msg_id) AS n_registrations
FROM parse_queries JOIN query_messages USING (msg_id)
WHERE status = 'ok'
GROUP BY ALL
