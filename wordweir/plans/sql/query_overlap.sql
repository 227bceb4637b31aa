WITH members AS (
    SELECT query_id, msg_id, count(*) OVER (PARTITION BY query_id) AS size
    FROM match_all_terms
    WHERE query_id IN (SELECT canonical_id FROM equivalent_queries))
SELECT a.query_id AS query_a, b.query_id AS query_b, count(*) AS n_common,
       a.size + b.size - n_common AS n_either, n_common / n_either AS jaccard
FROM members AS a JOIN members AS b USING (msg_id)
WHERE a.query_id < b.query_id
GROUP BY query_a, query_b, a.size, b.size
HAVING 2 * n_common >= n_either
