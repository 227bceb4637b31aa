SELECT query_id AS channel, msg_id, doc_id, text FROM live_matches
