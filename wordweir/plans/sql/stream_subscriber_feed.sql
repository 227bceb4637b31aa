SELECT query_id AS channel, msg_id, text, arrived_at AS received_at
FROM live_matches JOIN query_lookup USING (query_id)
WHERE arrived_at >= first_submitted_at
