SELECT origin, query_no, clause_no, token
FROM (FROM all_clauses WHERE kind = 'range')
JOIN matchable_tokens ON token BETWEEN lower(operand) AND lower(upper_operand)
WHERE coalesce(inclusive, true) OR token NOT IN (lower(operand), lower(upper_operand))
