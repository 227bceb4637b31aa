SELECT source_table, topic, partition_no,
       count(DISTINCT msg_id) AS n_records,
       count(*) - n_records AS n_redelivered,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS n_missing,
       count(DISTINCT msg_id) FILTER (arrived_at < latest_below) AS n_out_of_order
FROM (
    SELECT *, max(arrived_at) OVER (
        PARTITION BY source_table, topic, partition_no ORDER BY msg_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_below
    FROM (SELECT 'document_messages' AS source_table, * FROM document_messages
          UNION ALL SELECT 'query_messages', * FROM query_messages))
GROUP BY source_table, topic, partition_no
