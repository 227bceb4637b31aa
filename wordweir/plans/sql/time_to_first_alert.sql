SELECT action_id, p.user_id, count(msg_id) AS n_alerts,
       (epoch_us(min(alerted_at)) - epoch_us(started_at)) // 1000 AS wait_ms,
       CASE WHEN n_alerts > 0 THEN 'alerted' WHEN ended_at IS NOT NULL THEN 'gave_up'
            ELSE 'waiting' END AS outcome
FROM subscription_periods AS p
LEFT JOIN route_alerts AS a
  ON a.user_id = p.user_id AND a.query_id = p.query_id
 AND alerted_at >= started_at AND alerted_at < coalesce(ended_at, 'infinity')
GROUP BY action_id, p.user_id, started_at, ended_at
