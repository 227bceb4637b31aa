SELECT * EXCLUDE (tokens), count(*) OVER per_clause AS n_tokens,
       row_number() OVER (per_clause ORDER BY place) AS token_no,
       min(place) OVER per_clause AS first_place
FROM (SELECT *, unnest(range(len(tokens))) AS place, unnest(tokens) AS token
      FROM (SELECT *, regexp_extract_all(
                lower(operand), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*') AS tokens
            FROM all_clauses
            WHERE kind IN ('term', 'phrase')))
WHERE token NOT IN (FROM analyzer_stop_words)
WINDOW per_clause AS (PARTITION BY origin, query_no, clause_no)
