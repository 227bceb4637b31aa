WITH points AS (
    SELECT engine, ln(n_queries) AS x, ln(nullif(avg(n_handled), 0) / 10) AS y
    FROM valid_samples
    WHERE n_queries > 0
    GROUP BY trial_id, engine, n_queries
    HAVING max(n_handled) > 0),
lines AS (
    SELECT engine, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY engine
    HAVING count(DISTINCT x) > 1)
SELECT engine, count(*) AS n_points, slope, intercept,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       exp(intercept + slope * ln(1000000)) AS rate_at_million
FROM points LEFT JOIN lines USING (engine)
GROUP BY engine, slope, intercept
