WITH members AS (
    SELECT query_id, len(form) AS size, unnest(form) AS token_set
    FROM query_forms
    WHERE query_id IN (SELECT canonical_id FROM equivalent_queries))
SELECT broad.query_id AS broad_id, narrow.query_id AS narrow_id,
       (narrow.size - broad.size)::INT AS n_extra
FROM members AS broad JOIN members AS narrow USING (token_set)
WHERE broad.size < narrow.size
GROUP BY broad_id, narrow_id, broad.size, narrow.size
HAVING count(*) = broad.size
