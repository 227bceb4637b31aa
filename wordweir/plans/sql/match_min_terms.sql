SELECT query_id, msg_id, count(*)::INT AS n_hits, registered_at <= arrived_at AS is_live
FROM (SELECT query_id, min_match, registered_at, unnest(terms) AS token FROM register_queries)
JOIN document_tokens USING (token)
JOIN parse_documents USING (msg_id)
GROUP BY query_id, msg_id, min_match, is_live
HAVING count(*) >= min_match
