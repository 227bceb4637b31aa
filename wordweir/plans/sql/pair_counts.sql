SELECT corpus, w1, w2, count(*) AS n, count(DISTINCT text_id) AS n_lines
FROM (SELECT corpus, text_id, unnest(words[:-2]) AS w1, unnest(words[2:]) AS w2
      FROM mining_texts WHERE len(words) > 1)
GROUP BY ALL
