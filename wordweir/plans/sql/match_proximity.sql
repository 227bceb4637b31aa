SELECT query_no, clause_no, msg_id, min(spread) AS min_spread
FROM phrase_placings
WHERE origin = 'structured' AND distance >= 1
GROUP BY ALL
