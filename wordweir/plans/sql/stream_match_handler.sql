SELECT channel, msg_id, '[' || channel || '] ' || text AS result, NULL::VARCHAR AS error
FROM stream_subscriber_feed
