SELECT user_id, query_id, msg_id, alerted_at, html
FROM route_alerts JOIN highlight_matches USING (query_id, msg_id)
WHERE NOT is_cleared
