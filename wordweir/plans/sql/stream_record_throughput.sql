WITH counts AS (
    SELECT engine, worker_id, floor(epoch(handled_at) / 10)::BIGINT AS slot,
           count(DISTINCT entry_id) AS n
    FROM worker_log
    GROUP BY ALL)
SELECT engine, worker_id, to_timestamp(slot * 10) AS window_start, coalesce(n, 0) AS n_handled,
       '(' || strftime(make_timestamp((slot + 1) * 10000000), '%Y-%m-%d %H:%M:%S:%g') || ', '
           || worker_id || ', ' || n_handled || ')' AS sample_text
FROM (SELECT engine, worker_id, unnest(generate_series(min(slot), max(slot))) AS slot
      FROM counts
      GROUP BY engine, worker_id)
LEFT JOIN counts USING (engine, worker_id, slot)
