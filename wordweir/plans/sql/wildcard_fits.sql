SELECT origin, query_no, clause_no, token
FROM (SELECT *, translate(regexp_replace(lower(operand), '[%_!]', '!\0', 'g'), '*?', '%_') AS shape
      FROM all_clauses WHERE kind = 'wildcard')
JOIN matchable_tokens ON token LIKE shape ESCAPE '!'
