SELECT query_no AS string_no, msg_id, n_hits FROM clause_query_matches WHERE origin = 'typed'
