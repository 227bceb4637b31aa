-- The clauses that their queries don't ignore.
SELECT origin, query_no, clause_no, occur,
       count(*) FILTER (occur = 'must') OVER (PARTITION BY origin, query_no) AS n_must
FROM all_clauses
WHERE occur IN ('must', 'should', 'must_not')
  AND (coalesce(kind, '') NOT IN ('term', 'phrase')
       OR (origin, query_no, clause_no) IN (SELECT origin, query_no, clause_no FROM clause_tokens))
