SELECT user_id, count(*) AS n_clears, max(acted_at) AS last_cleared_at,
       (SELECT count(clear_id) FROM submissions_with_next_clear AS s WHERE s.user_id = c.user_id)
           AS n_history_removed,
       (SELECT count(ended_at) FROM subscription_periods AS p WHERE p.user_id = c.user_id)
           AS n_subscriptions_removed,
       (SELECT count(*) FROM route_alerts AS a WHERE a.user_id = c.user_id AND is_cleared)
           AS n_alerts_removed,
       (SELECT count(*) FROM route_alerts AS a WHERE a.user_id = c.user_id AND NOT is_cleared)
           AS n_alerts_kept
FROM clear_actions AS c
GROUP BY user_id
