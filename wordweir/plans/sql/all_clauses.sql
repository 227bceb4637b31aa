-- The clauses of the structured queries and of the flat search strings.
SELECT 'structured' AS origin, query_no, clause_no::INT AS clause_no, clause.occur, clause.kind,
       clause.operand, clause.upper_operand, clause.distance, clause.inclusive
FROM (SELECT query_no, unnest(range(len(clauses))) AS clause_no, unnest(clauses) AS clause
      FROM clause_queries)
UNION ALL
SELECT 'typed', * FROM parse_query_strings
