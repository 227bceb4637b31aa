SELECT token, count(*) AS df, sum(tf)::BIGINT AS total_tf,
       1 + ln((SELECT count(*) FROM text_lines) / (count(*) + 1)) AS idf
FROM build_inverted_index
GROUP BY token
