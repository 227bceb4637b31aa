-- Every way to put a phrase's tokens on distinct positions of a document within its slack.
WITH RECURSIVE placed AS (
    SELECT origin, query_no, clause_no, distance, n_tokens, msg_id, [pos] AS taken,
           pos - place AS least_shift, pos - place AS greatest_shift
    FROM clause_tokens JOIN analyze_documents USING (token)
    WHERE kind = 'phrase' AND token_no = 1
    UNION ALL
    SELECT origin, query_no, clause_no, p.distance, p.n_tokens, msg_id, list_append(taken, pos),
           least(least_shift, pos - place), greatest(greatest_shift, pos - place)
    FROM placed AS p
    JOIN clause_tokens USING (origin, query_no, clause_no)
    JOIN analyze_documents USING (msg_id, token)
    WHERE token_no = len(taken) + 1
      AND NOT list_contains(taken, pos)
      AND greatest(greatest_shift, pos - place) - least(least_shift, pos - place)
          <= greatest(p.distance, 0))
SELECT origin, query_no, clause_no, distance, msg_id, taken[1] AS first_pos,
       (greatest_shift - least_shift)::INT AS spread
FROM placed
WHERE len(taken) = n_tokens
