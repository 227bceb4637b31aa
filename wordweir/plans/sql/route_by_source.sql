SELECT DISTINCT entry_id,
       CASE WHEN source_name ILIKE '%query%' THEN 'query'
            WHEN source_name ILIKE '%document%' THEN 'document'
            ELSE 'ignored' END AS route,
       msg_id
FROM worker_log
