SELECT trial_id, engine, n_queries, sampled_at, worker_no, n_handled
FROM parse_throughput_samples JOIN throughput_samples USING (sample_id)
WHERE status = 'ok'
