SELECT table_name, key_id, second_id, count(*) AS copies
FROM (
    SELECT 'article_tags' AS table_name, article_id AS key_id, tag_id AS second_id FROM article_tags
    UNION ALL SELECT 'departments', department_id, 0 FROM departments
    UNION ALL SELECT 'security_roles', role_id, 0 FROM security_roles
    UNION ALL SELECT 'categories', category_id, 0 FROM categories
    UNION ALL SELECT 'topic_tags', tag_id, 0 FROM topic_tags
    UNION ALL SELECT 'staff_users', user_id, 0 FROM staff_users
    UNION ALL SELECT 'articles', article_id, 0 FROM articles
    UNION ALL SELECT 'audit_log', log_id, 0 FROM audit_log
    UNION ALL SELECT 'view_log', view_id, 0 FROM view_log
    UNION ALL SELECT 'notifications', notification_id, 0 FROM notifications
)
GROUP BY ALL
HAVING count(*) > 1
