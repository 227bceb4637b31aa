SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY n DESC, w1, w2)::INT AS rank_no,
       w1, w2, n,
       '{"type": "terms-query", "terms": ["' || array_to_string([
           CASE WHEN c = ' ' THEN '", "'
                WHEN unicode(c) = 8 OR c BETWEEN ' ' AND '~' THEN (to_json(c)::VARCHAR)[2:-2]
                WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
           END FOR c IN regexp_extract_all(w1 || ' ' || w2, '(?s).')], '')
           || '"], "minimum-match": 2}' AS payload
FROM pair_counts
WHERE n >= 5
QUALIFY rank_no <= CASE corpus WHEN 'posts' THEN 100000 ELSE 100 END
