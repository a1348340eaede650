SELECT article_id, user_id, p.security_level
FROM articles JOIN user_periods p USING (user_id)
WHERE holds_until = TIMESTAMP 'infinity'
