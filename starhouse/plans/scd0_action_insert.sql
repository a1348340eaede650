SELECT action_sk::BIGINT AS action_sk, action_key, action, required_level::SMALLINT AS security_level, false AS is_new
FROM standard_actions
UNION ALL
SELECT 7 + row_number() OVER (ORDER BY action_key), action_key, action, security_level, true
FROM logged_actions ANTI JOIN standard_actions USING (action_key)
