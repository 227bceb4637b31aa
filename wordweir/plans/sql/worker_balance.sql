SELECT *, n_documents / nullif(avg(n_documents) OVER (PARTITION BY run_id, engine), 0) AS load_ratio
FROM (SELECT run_id, engine, worker_id,
             count(DISTINCT entry_id) FILTER (route = 'document') AS n_documents,
             count(DISTINCT entry_id) FILTER (route = 'query') AS n_queries,
             count(DISTINCT entry_id) FILTER (route = 'ignored') AS n_ignored
      FROM worker_log JOIN route_by_source USING (entry_id)
      GROUP BY ALL)
