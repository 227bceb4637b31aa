WITH patterns AS (
    SELECT query_id, string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC) AS words
    FROM (SELECT query_id, unnest(string_split(query_text, ' ')) AS word FROM query_lookup)
    WHERE word <> ''
    GROUP BY ALL)
SELECT query_id, msg_id,
       regexp_replace(lower(text), words, '<span style="background-color: #FFFF00">\0</span>', 'g')
           AS html,
       len(regexp_extract_all(lower(text), words))::INT AS n_marks
FROM live_matches JOIN patterns USING (query_id)
