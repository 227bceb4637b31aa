WITH typed AS (
    SELECT DISTINCT action_id, user_id, acted_at, lower(input_text) AS query_text, published
    FROM user_actions
    WHERE action_kind = 'subscribe' AND input_text IS NOT NULL)
SELECT action_id, user_id, acted_at, query_text,
       len(string_split(query_text, ' '))::INT AS min_match,
       '{"type": "terms-query", "terms": ["' || coalesce(array_to_string([
           CASE WHEN c = ' ' THEN '", "'
                WHEN unicode(c) IN (8, 9, 10, 12, 13) OR c BETWEEN ' ' AND '~'
                    THEN (to_json(c)::VARCHAR)[2:-2]
                WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
           END FOR c IN regexp_extract_all(query_text, '(?s).')], ''), '')
           || '"], "minimum-match": ' || min_match || '}' AS payload,
       md5(payload) AS query_id,
       coalesce(published, false) AS accepted
FROM typed
