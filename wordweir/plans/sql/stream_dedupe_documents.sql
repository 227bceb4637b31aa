SELECT doc_id, first(msg_id ORDER BY arrived_at, msg_id) AS first_msg_id,
       min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at, count(*) AS n_copies
FROM parse_documents
GROUP BY doc_id
