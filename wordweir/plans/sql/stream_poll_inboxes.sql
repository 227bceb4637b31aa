WITH moments AS (
    SELECT arrived_at AS moment FROM document_messages
    UNION SELECT arrived_at FROM query_messages
    UNION SELECT acted_at FROM user_actions),
polls AS (
    SELECT DISTINCT to_timestamp((floor(epoch(moment) / 21600) + 1) * 21600) AS polled_at
    FROM moments),
pollers AS (
    SELECT DISTINCT polled_at, user_id FROM polls JOIN user_actions ON acted_at < polled_at),
open_periods AS (
    SELECT polled_at, user_id, query_id, started_at
    FROM polls JOIN subscription_periods
      ON started_at < polled_at AND (ended_at IS NULL OR ended_at >= polled_at)),
subscribed AS (
    SELECT polled_at, user_id, count(*) AS n FROM open_periods GROUP BY ALL),
alerted AS (
    SELECT polled_at, user_id, count(*) AS n,
           list(msg_id ORDER BY arrived_at DESC, msg_id DESC, query_id)[:101] AS page
    FROM open_periods JOIN live_matches USING (query_id)
    WHERE started_at <= arrived_at AND arrived_at < polled_at
    GROUP BY ALL)
SELECT polled_at, user_id, coalesce(subscribed.n, 0) AS n_subscriptions,
       coalesce(alerted.n, 0) AS n_stored, coalesce(page, []) AS page
FROM pollers
LEFT JOIN subscribed USING (polled_at, user_id)
LEFT JOIN alerted USING (polled_at, user_id)
