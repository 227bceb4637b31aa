WITH horizon AS (
    SELECT epoch_us(max(arrived_at)) - 3600000000
    FROM (FROM document_messages UNION ALL FROM query_messages)),
rebuilt AS (
    SELECT query_id, min(arrived_at) AS reregistered_at
    FROM parse_queries JOIN query_messages USING (msg_id)
    WHERE epoch_us(arrived_at) > (FROM horizon)
    GROUP BY ALL)
SELECT query_id, reregistered_at IS NOT NULL AS survived, reregistered_at,
       count(msg_id) FILTER (arrived_at >= reregistered_at) AS n_replayed,
       count(msg_id) - n_replayed AS n_missed
FROM register_queries
LEFT JOIN rebuilt USING (query_id)
LEFT JOIN (FROM live_matches WHERE epoch_us(arrived_at) > (FROM horizon)) USING (query_id)
GROUP BY query_id, reregistered_at
