SELECT msg_id, pos::INT AS pos, token, token IN (FROM analyzer_stop_words) AS is_stop
FROM (
    SELECT msg_id, unnest(range(len(tokens))) AS pos, unnest(tokens) AS token
    FROM (SELECT msg_id, regexp_extract_all(
              lower(text), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*') AS tokens
          FROM parse_documents))
