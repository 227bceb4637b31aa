SELECT phrase_no, msg_id, count(*)::INT AS n_shared
FROM watch_phrase_tokens JOIN document_tokens USING (token)
GROUP BY ALL
