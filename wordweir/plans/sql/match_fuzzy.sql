SELECT query_no, clause_no, msg_id, min(edits) AS min_edits
FROM fuzzy_fits JOIN document_tokens USING (token)
WHERE origin = 'structured'
GROUP BY ALL
