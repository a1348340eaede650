SELECT a.article_id, a.user_id, a.created_at, p.security_level
FROM articles a
LEFT JOIN user_periods p ON p.user_id = a.user_id AND a.created_at >= p.holds_from AND a.created_at < p.holds_until
