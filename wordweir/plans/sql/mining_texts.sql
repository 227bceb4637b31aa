-- The captured posts and the English articles, cleaned and split into words.
SELECT corpus, text_id, cleaned, [
           replace(piece, '''', '')
           FOR piece IN regexp_extract_all(cleaned, '[^\t-\r\x{85}\pZ]+')
           IF NOT list_contains(stops, piece)] AS words
FROM (
    SELECT corpus, text_id,
           regexp_replace(lower(text), 'https*://[^\t-\r\x{85}\pZ]*[\t-\r\x{85}\pZ]?', '', 'g')
               AS unlinked,
           regexp_replace(unlinked, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           translate(trimmed, '"!.?;,', '') AS cleaned
    FROM (SELECT 'posts' AS corpus, line_id AS text_id, text FROM read_json_lines
          UNION ALL SELECT 'articles', doc_id, text FROM documents WHERE lang = 'en')
    WHERE text <> ''),
    (SELECT coalesce(list(word), []) AS stops FROM stop_words WHERE list_name = 'mining')
