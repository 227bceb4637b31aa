SELECT *
FROM clause_weights
QUALIFY NOT bool_or(occur = 'must') OVER (PARTITION BY query_id)
     OR row_number() OVER (PARTITION BY query_id ORDER BY occur <> 'must', weight, clause_no) = 1
