WITH
texts(table_name, column_name, row_id, content, allowed) AS (
    SELECT 'departments', 'department_name', department_id, department_name, 30 FROM departments
    UNION ALL SELECT 'categories', 'category_name', category_id, category_name, 30 FROM categories
    UNION ALL SELECT 'topic_tags', 'tag_name', tag_id, tag_name, 30 FROM topic_tags
    UNION ALL SELECT 'audit_log', 'action_name', log_id, action_name, 20 FROM audit_log
    UNION ALL SELECT 'articles', 'title', article_id, title, 255 FROM articles
    UNION ALL SELECT 'staff_users', 'first_name', user_id, first_name, 50 FROM staff_users
    UNION ALL SELECT 'staff_users', 'last_name', user_id, last_name, 50 FROM staff_users
    UNION ALL SELECT 'staff_users', 'email', user_id, email, 100 FROM staff_users
    UNION ALL SELECT 'user_changes', 'first_name', change_id, first_name, 50 FROM user_changes
    UNION ALL SELECT 'user_changes', 'last_name', change_id, last_name, 50 FROM user_changes
    UNION ALL SELECT 'user_changes', 'email', change_id, email, 100 FROM user_changes
    UNION ALL
    SELECT 'catalog_changes', 'new_name', change_id, new_name, if(article_id IS NULL, 30, 255) FROM catalog_changes
),
levels(table_name, row_id, level) AS (
    SELECT 'security_roles', role_id, security_level FROM security_roles
    UNION ALL SELECT 'articles', article_id, security_level FROM articles
    UNION ALL SELECT 'catalog_changes', change_id, security_level FROM catalog_changes
)
SELECT table_name, column_name, row_id, length(rtrim(content, ' '))::INT AS measured, allowed
FROM texts
WHERE measured > allowed
UNION
SELECT table_name, 'security_level', row_id, level, 255 FROM levels WHERE level NOT BETWEEN 0 AND 255
