SELECT DISTINCT msg_id, partition_no, msg_offset,
       topic || ':' || partition_no || ':' || msg_offset || ': key=' || coalesce(msg_key, 'None')
           || ' value=' || coalesce(payload, 'None') AS record_text
FROM document_messages
