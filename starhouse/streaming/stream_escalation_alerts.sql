SELECT l.log_id, l.acted_at, l.user_id, l.article_id, l.action_key,
       u.security_level AS actor_level, a.security_level AS required_level
FROM logged l
JOIN articles a ON a.article_id = l.article_id
JOIN cleared_staff u ON u.user_id = l.user_id
WHERE u.security_level < a.security_level
