WITH hourly AS (
    SELECT *, to_timestamp(floor(epoch(alerted_at) / 3600) * 3600) AS hour_start FROM route_alerts)
SELECT user_id, hour_start, count(*) AS n_alerts, count(DISTINCT msg_id) AS n_documents,
       count(DISTINCT query_id) AS n_queries,
       first(query_id ORDER BY n DESC, query_id) AS top_query_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, hour_start, query_id) AS n FROM hourly)
GROUP BY ALL
