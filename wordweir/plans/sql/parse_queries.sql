SELECT msg_id, md5(payload) AS query_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN lower(json_extract_string(doc, '$.type')) IS DISTINCT FROM 'terms-query'
                THEN 'bad_type'
            WHEN json_type(doc, '$.terms') IS DISTINCT FROM 'ARRAY'
                OR list_distinct(json_type(doc, '$.terms[*]')) <> ['VARCHAR'] THEN 'bad_terms'
            WHEN minimum <> 'null' AND NOT (
                regexp_full_match(minimum, '-?\d+') AND try_cast(minimum AS INT) IS NOT NULL)
                THEN 'bad_minimum'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.terms[*]') END AS terms,
       CASE WHEN status = 'ok' THEN coalesce(try_cast(minimum AS INT), len(terms)::INT) END
           AS min_match
FROM (SELECT DISTINCT msg_id, payload, CASE WHEN json_valid(payload) THEN payload END AS doc,
             json_extract(doc, '$."minimum-match"')::VARCHAR AS minimum
      FROM query_messages)
