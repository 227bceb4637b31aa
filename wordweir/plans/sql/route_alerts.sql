SELECT user_id, query_id, msg_id, arrived_at AS alerted_at, ended_at IS NOT NULL AS is_cleared
FROM live_matches JOIN subscription_periods USING (query_id)
WHERE started_at <= arrived_at AND (ended_at IS NULL OR ended_at > arrived_at)
