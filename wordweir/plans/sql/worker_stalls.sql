SELECT *, (epoch_us(stall_end) - epoch_us(stall_start)) // 10000000 - 1 AS n_missed
FROM (SELECT trial_id, engine, worker_no, sampled_at AS stall_start,
             lead(sampled_at) OVER (PARTITION BY trial_id, engine, worker_no ORDER BY sampled_at)
                 AS stall_end
      FROM valid_samples)
WHERE n_missed >= 1
