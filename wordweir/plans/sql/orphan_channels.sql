SELECT query_id, count(*) - count(delivered) AS n_dropped, count(delivered) AS n_delivered,
       max(arrived_at) FILTER (delivered IS NULL) AS last_dropped_at,
       query_id IN (SELECT query_id FROM subscription_periods) AS ever_subscribed
FROM live_matches
LEFT JOIN (SELECT DISTINCT query_id, msg_id, true AS delivered FROM route_alerts)
USING (query_id, msg_id)
GROUP BY query_id
HAVING n_dropped > 0
