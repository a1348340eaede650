SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'security_roles', count(*) FROM security_roles
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'topic_tags', count(*) FROM topic_tags
UNION ALL SELECT 'staff_users', count(*) FROM staff_users
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'article_tags', count(*) FROM article_tags
UNION ALL SELECT 'audit_log', count(*) FROM audit_log
UNION ALL SELECT 'view_log', count(*) FROM view_log
UNION ALL SELECT 'notifications', count(*) FROM notifications
