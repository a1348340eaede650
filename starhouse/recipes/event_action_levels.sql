SELECT log_id, action_name, security_level AS required_level FROM logged JOIN logged_actions USING (action_key)
