SELECT l.log_id, l.user_id, l.article_id, strftime(l.acted_at, '%Y%m%d')::INT AS date_id,
       p.security_level AS actor_level, p.department_id, p.security_level < a.security_level AS is_escalated
FROM logged l
JOIN articles a ON a.article_id = l.article_id
JOIN user_periods p ON p.user_id = l.user_id AND l.acted_at >= p.holds_from AND l.acted_at < p.holds_until
WHERE year(l.acted_at) BETWEEN 2020 AND 2030
