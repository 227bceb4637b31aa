WITH hourly AS (
    SELECT query_id, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
           count(*) AS n_matches, count(DISTINCT doc_id) AS n_distinct
    FROM live_matches
    GROUP BY ALL)
SELECT this.*, this.n_matches - coalesce(previous.n_matches, 0) AS n_change
FROM hourly AS this
LEFT JOIN hourly AS previous
  ON previous.query_id = this.query_id AND previous.hour_start = this.hour_start - INTERVAL 1 HOUR
