-- Aligns both words character by character. Only pairs with nearly the same letters are tried.
WITH RECURSIVE aligned AS (
    SELECT origin, query_no, clause_no, token, max_edits, word AS a, token AS b, 0 AS edits
    FROM (SELECT *, lower(operand) AS word, greatest(least(distance, 2), 0) AS max_edits
          FROM all_clauses WHERE kind = 'fuzzy')
    JOIN matchable_tokens ON length(token) BETWEEN length(word) - max_edits
                                               AND length(word) + max_edits
    WHERE length(translate(token, word, '')) <= max_edits
    UNION
    SELECT origin, query_no, clause_no, token, max_edits, a[from_a + 1:], b[from_b + 1:],
           edits + cost
    FROM aligned,
         (VALUES (1, 1, 0), (1, 1, 1), (1, 0, 1), (0, 1, 1), (2, 2, 1))
             AS moves(from_a, from_b, cost)
    WHERE edits + cost <= max_edits AND length(a) >= from_a AND length(b) >= from_b
      AND (cost = 1 OR a[1] = b[1])
      AND (from_a < 2 OR (a[1] = b[2] AND a[2] = b[1])))
SELECT origin, query_no, clause_no, token, min(edits) AS edits
FROM aligned
WHERE a = '' AND b = ''
GROUP BY ALL
