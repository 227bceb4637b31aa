WITH phrases AS (
    SELECT words[start:start + size - 1] AS run, count(*) AS n
    FROM (SELECT words, unnest(generate_series(1, len(words))) AS start FROM corpus_words),
         generate_series(2, 6) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING n >= 5)
SELECT array_to_string(run, ' ') AS phrase, len(run)::INT AS n_words, n,
       run NOT IN (SELECT unnest([run[2:], run[:-2]]) FROM phrases) AS is_maximal
FROM phrases
