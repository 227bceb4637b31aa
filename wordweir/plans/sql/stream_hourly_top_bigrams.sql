WITH texts AS (
    SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
           regexp_replace(lower(text), 'https*://[^\t-\r\x{85}\pZ]*[\t-\r\x{85}\pZ]?', '', 'g')
               AS unlinked,
           [replace(piece, '''', '')
            FOR piece IN regexp_extract_all(translate(unlinked, '"!.?;,', ''), '[^\t-\r\x{85}\pZ]+')
            IF NOT list_contains(stops, piece)] AS words
    FROM parse_documents,
         (SELECT coalesce(list(word), []) AS stops FROM stop_words WHERE list_name = 'mining')),
counts AS (
    SELECT hour_start, w1, w2, count(*) AS n
    FROM (SELECT hour_start, unnest(words[:-2]) AS w1, unnest(words[2:]) AS w2
          FROM texts WHERE len(words) > 1)
    GROUP BY ALL)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, w1, w2)::INT AS rank_no,
       w1, w2, n
FROM counts
WHERE n >= 5
QUALIFY rank_no <= 100
