-- A regex is run once over the whole vocabulary, laid out as lines that no class may cross.
WITH usable AS MATERIALIZED (
    SELECT *, replace(lower(operand), '[^', '[^\n') AS regex
    FROM all_clauses
    WHERE kind = 'regex' AND try(regexp_matches('', lower(operand))) IS NOT NULL)
SELECT origin, query_no, clause_no, unnest(regexp_extract_all(
    (SELECT string_agg(token, chr(10)) FROM matchable_tokens), '(?m)^(?:' || regex || ')$'
)) AS token
FROM usable
