WITH RECURSIVE links(a, b) AS (
    SELECT query_a, query_b FROM query_overlap
    UNION SELECT query_b, query_a FROM query_overlap
    UNION SELECT canonical_id, query_id FROM equivalent_queries),
reached(origin, query_id) AS (
    SELECT query_id, query_id FROM register_queries
    UNION SELECT origin, b FROM reached JOIN links ON query_id = a WHERE origin < b)
SELECT query_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT query_id, min(origin) AS family_id FROM reached GROUP BY ALL)
