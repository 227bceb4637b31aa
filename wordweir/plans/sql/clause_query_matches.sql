WITH fits AS (
    SELECT origin, query_no, clause_no, token FROM clause_tokens WHERE kind = 'term'
    UNION FROM wildcard_fits
    UNION FROM regex_fits
    UNION FROM range_fits
    UNION SELECT * EXCLUDE (edits) FROM fuzzy_fits),
hits AS (
    SELECT origin, query_no, clause_no, msg_id FROM fits JOIN document_tokens USING (token)
    UNION SELECT origin, query_no, clause_no, msg_id FROM phrase_placings)
SELECT origin, query_no, msg_id, count(*)::INT AS n_hits
FROM hits JOIN effective_clauses USING (origin, query_no, clause_no)
GROUP BY origin, query_no, msg_id, n_must
HAVING count(*) FILTER (occur = 'must') = n_must AND NOT bool_or(occur = 'must_not')
