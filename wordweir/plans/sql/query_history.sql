SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY acted_at, action_id)::INT AS entry_no,
       query_text,
       CASE WHEN accepted THEN query_id END AS query_id,
       CASE WHEN accepted THEN row_number() OVER (
           PARTITION BY user_id, accepted ORDER BY acted_at DESC, action_id DESC)::INT - 1
       END AS id_pos
FROM submissions_with_next_clear
WHERE clear_id IS NULL
