SELECT s.*, c.acted_at AS cleared_at, c.action_id AS clear_id
FROM submit_user_queries AS s
LEFT JOIN clear_actions AS c
  ON c.user_id = s.user_id AND (c.acted_at, c.action_id) > (s.acted_at, s.action_id)
QUALIFY row_number() OVER (PARTITION BY s.action_id ORDER BY c.acted_at, c.action_id) = 1
