SELECT a.article_id, (u.security_level < a.security_level) IS TRUE AS is_escalated
FROM articles a LEFT JOIN cleared_staff u USING (user_id)
