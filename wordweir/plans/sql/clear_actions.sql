SELECT DISTINCT user_id, acted_at, action_id FROM user_actions WHERE action_kind = 'clear'
