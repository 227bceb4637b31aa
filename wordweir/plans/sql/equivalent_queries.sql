SELECT query_id, min(query_id) OVER (PARTITION BY form) AS canonical_id,
       count(*) OVER (PARTITION BY form) AS group_size
FROM query_forms
