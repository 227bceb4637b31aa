WITH each_term AS (
    SELECT query_id, len(terms) AS n_terms, unnest(range(len(terms))) AS term_no,
           regexp_extract_all(unnest(terms), '[^\t-\r\x{85}\pZ]+') AS words
    FROM register_queries),
each_word AS (
    SELECT *, unnest(range(len(words))) AS word_no, unnest(words) AS word
    FROM each_term
    WHERE query_id NOT IN (SELECT query_id FROM each_term WHERE len(words) = 0)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY term_no, word_no) - 1 AS clause_no
    FROM each_word)
SELECT DISTINCT query_id, clause_no::INT AS clause_no, token,
       CASE WHEN (word_no = 0 AND term_no > 0)
              OR (word_no = len(words) - 1 AND term_no < n_terms - 1)
            THEN 'must' ELSE 'should' END AS occur
FROM (SELECT *, unnest(regexp_extract_all(
          lower(word), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*')) AS token
      FROM numbered)
WHERE token NOT IN (FROM analyzer_stop_words)
