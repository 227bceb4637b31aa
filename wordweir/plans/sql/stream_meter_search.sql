WITH posts AS (
    SELECT DISTINCT msg_id, partition_no::BIGINT AS worker_id,
           floor(epoch(arrived_at) / 10)::BIGINT AS slot
    FROM document_messages),
registrations AS (
    SELECT floor(epoch(arrived_at) / 10)::BIGINT AS slot, count(DISTINCT msg_id) AS n_queries
    FROM query_messages
    GROUP BY ALL),
own AS (
    SELECT worker_id, slot, count(DISTINCT msg_id) AS n_documents, count(query_id) AS n_matches
    FROM posts LEFT JOIN live_matches USING (msg_id)
    GROUP BY ALL),
slots AS (
    SELECT unnest(generate_series(min(slot), max(slot))) AS slot
    FROM (SELECT slot FROM posts UNION ALL SELECT slot FROM registrations))
SELECT worker_id, to_timestamp(slot * 10) AS window_start,
       coalesce(n_documents, 0) + coalesce(n_queries, 0) AS n_handled,
       coalesce(n_matches, 0) AS n_published,
       '(' || strftime(make_timestamp((slot + 1) * 10000000), '%Y-%m-%d %H:%M:%S:%g') || ', '
           || worker_id || ', ' || n_handled || ')' AS sample_text
FROM (SELECT DISTINCT worker_id FROM posts)
CROSS JOIN slots
LEFT JOIN own USING (worker_id, slot)
LEFT JOIN registrations USING (slot)
