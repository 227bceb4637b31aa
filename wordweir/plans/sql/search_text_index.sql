WITH asked AS (
    SELECT request_id, len(tokens) AS n_asked, unnest(tokens) AS token
    FROM (SELECT request_id, regexp_extract_all(
              lower(search_text), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*') AS tokens
          FROM search_requests)),
scored AS (
    SELECT request_id, line_id,
           count(*) / n_asked * sum(sqrt(tf) * idf * idf / sqrt(line_length)) AS score
    FROM asked JOIN build_inverted_index USING (token) JOIN stream_term_statistics USING (token)
    GROUP BY request_id, line_id, n_asked)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, line_id)::INT
           AS rank_no,
       line_id, score
FROM scored
QUALIFY rank_no <= 10
