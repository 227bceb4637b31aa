SELECT *, count(DISTINCT clause_no) OVER (PARTITION BY corpus, rank_no) AS n_clauses
FROM (SELECT corpus, rank_no, clause_no, unnest(regexp_extract_all(
          word, '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*')) AS token
      FROM (SELECT corpus, rank_no, unnest([0, 1]) AS clause_no, unnest([w1, w2]) AS word
            FROM ranked_pairs
            WHERE w1 <> '' AND w2 <> ''))
WHERE token NOT IN (FROM analyzer_stop_words)
