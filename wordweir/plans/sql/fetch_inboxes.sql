SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY alerted_at DESC, msg_id DESC, query_id
       )::INT - 1 AS inbox_pos,
       query_id, msg_id, alerted_at, html
FROM stream_deliver_alerts
QUALIFY inbox_pos <= 100
