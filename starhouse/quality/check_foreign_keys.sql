WITH
children AS (
    SELECT 'staff_users' AS child_table, department_id, role_id FROM staff_users
    UNION ALL BY NAME SELECT 'articles' AS child_table, category_id, tag_id, department_id, user_id FROM articles
    UNION ALL BY NAME SELECT DISTINCT 'article_tags' AS child_table, article_id, tag_id FROM article_tags
    UNION ALL BY NAME SELECT 'audit_log' AS child_table, article_id, user_id FROM logged
    UNION ALL BY NAME SELECT 'view_log' AS child_table, article_id, user_id FROM (SELECT DISTINCT * FROM view_log)
    UNION ALL BY NAME
    SELECT 'notifications' AS child_table, article_id, user_id FROM (SELECT DISTINCT * FROM notifications)
),
parents(child_column, missing_id) AS (
    SELECT 'department_id', department_id FROM departments
    UNION ALL SELECT 'role_id', role_id FROM security_roles
    UNION ALL SELECT 'category_id', category_id FROM categories
    UNION ALL SELECT 'tag_id', tag_id FROM topic_tags
    UNION ALL SELECT 'user_id', user_id FROM staff_users
    UNION ALL SELECT 'article_id', article_id FROM articles
)
SELECT child_table, child_column, missing_id, count(*) AS orphan_rows
FROM (UNPIVOT children ON COLUMNS(* EXCLUDE (child_table)) INTO NAME child_column VALUE missing_id)
ANTI JOIN parents USING (child_column, missing_id)
GROUP BY ALL
