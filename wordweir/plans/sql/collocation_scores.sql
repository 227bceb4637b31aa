WITH word_counts AS (
    SELECT word, count(*) AS n, sum(count(*)) OVER ()::DOUBLE AS total
    FROM (SELECT unnest(words) AS word FROM corpus_words)
    GROUP BY word)
SELECT w1, w2, pair.n, a.n AS n1, b.n AS n2, pair.n / a.total AS raw_freq,
       log2(pair.n * a.total / (n1 * n2)) AS pmi,
       (pair.n - n1 * n2 / a.total) / sqrt(pair.n) AS t_score
FROM bigram_counts AS pair JOIN word_counts AS a ON a.word = w1 JOIN word_counts AS b ON b.word = w2
WHERE is_frequent
