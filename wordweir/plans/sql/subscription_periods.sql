SELECT action_id, user_id, query_id, acted_at AS started_at, cleared_at AS ended_at
FROM submissions_with_next_clear
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY user_id, query_id, clear_id ORDER BY acted_at, action_id) = 1
