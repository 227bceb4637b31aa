SELECT user_id, query_id, started_at AS since,
       count(*) OVER (PARTITION BY query_id) AS n_subscribers
FROM subscription_periods
WHERE ended_at IS NULL
