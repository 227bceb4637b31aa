WITH flat AS (
    SELECT string_no, regexp_extract_all(query_text, replace(
        '[+-]?(?:"[^"]+"(?:~\d)?|/[^/]+/|\[WORD TO WORD\]|\{WORD TO WORD\}|WORD~\d?'
            || '|[\pL\pN*?][\pL\pM\pN_''.*?-]*)(?: +|$)',
        'WORD', '[\pL\pN][\pL\pM\pN_''.-]*')) AS items
    FROM query_strings
    WHERE array_to_string(items, '') = ltrim(query_text, ' ')),
parsed AS (
    SELECT string_no, clause_no::INT AS clause_no,
           CASE item[1] WHEN '+' THEN 'must' WHEN '-' THEN 'must_not' ELSE 'should' END AS occur,
           rtrim(ltrim(item, '+-'), ' ') AS body,
           CASE WHEN body[1] = '"' THEN 'phrase' WHEN body[1] = '/' THEN 'regex'
                WHEN body[1] IN ('[', '{') THEN 'range' WHEN contains(body, '~') THEN 'fuzzy'
                WHEN regexp_matches(body, '[*?]') THEN 'wildcard' ELSE 'term' END AS kind,
           CASE kind WHEN 'phrase' THEN split_part(body, '"', 2) WHEN 'regex' THEN body[2:-2]
                WHEN 'range' THEN split_part(body[2:-2], ' ', 1)
                ELSE split_part(body, '~', 1) END AS operand,
           CASE kind WHEN 'range' THEN split_part(body[2:-2], ' ', 3) END AS upper_operand,
           CASE kind WHEN 'phrase' THEN coalesce(try_cast(body[-1] AS INT), 0)
                WHEN 'fuzzy' THEN coalesce(try_cast(body[-1] AS INT), 2) END AS distance,
           CASE kind WHEN 'range' THEN body[1] = '[' END AS inclusive
    FROM (SELECT string_no, unnest(range(len(items))) AS clause_no, unnest(items) AS item
          FROM flat))
SELECT * EXCLUDE (body)
FROM parsed
QUALIFY NOT bool_or(
    kind NOT IN ('phrase', 'regex') AND list_has_any([operand, upper_operand], ['AND', 'OR', 'NOT'])
) OVER (PARTITION BY string_no)
