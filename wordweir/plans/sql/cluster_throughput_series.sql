SELECT trial_id, engine, to_timestamp(slot * 10) AS slot_start, n_workers, n / 10 AS rate,
       sum(n) OVER (PARTITION BY trial_id, engine ORDER BY slot RANGE 5 PRECEDING) / 60
           AS minute_rate
FROM (SELECT trial_id, engine, floor(epoch(sampled_at) / 10)::BIGINT AS slot,
             count(DISTINCT worker_no) AS n_workers, sum(n_handled) AS n
      FROM valid_samples
      GROUP BY ALL)
