SELECT token, line_id, count(*)::INT AS tf, list(pos::INT ORDER BY pos) AS positions, line_length
FROM (
    SELECT line_id, len(tokens)::INT AS line_length, unnest(range(len(tokens))) AS pos,
           unnest(tokens) AS token
    FROM (SELECT line_id, regexp_extract_all(
              lower(line_text), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*') AS tokens
          FROM text_lines))
GROUP BY ALL
