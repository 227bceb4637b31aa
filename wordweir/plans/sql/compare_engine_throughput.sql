SELECT *, mean_rate / nullif(max(mean_rate) OVER (PARTITION BY n_queries), 0) AS share_of_best
FROM (SELECT engine, n_queries, count(DISTINCT trial_id) AS n_trials, count(*) AS n_samples,
             count(*) FILTER (n_handled = 0) AS n_idle, avg(n_handled) / 10 AS mean_rate,
             max(n_handled) / 10 AS max_rate
      FROM valid_samples
      GROUP BY ALL)
