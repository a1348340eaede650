SELECT log_id, user_id, article_id, date_id, action_key, actor_level, security_level AS required_level
FROM workflow_events JOIN logged_actions USING (action_key)
WHERE actor_level < security_level
