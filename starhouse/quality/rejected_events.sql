SELECT * FROM (
    SELECT 'audit_log' AS source_table, l.log_id AS event_id, l.acted_at AS event_at, l.article_id, l.user_id,
           CASE
               WHEN l.article_id NOT IN (SELECT article_id FROM articles) THEN 'unknown_article'
               WHEN u.user_id IS NULL THEN 'unknown_user'
               WHEN u.role_id NOT IN (SELECT role_id FROM security_roles) THEN 'unknown_role'
               WHEN u.department_id NOT IN (SELECT department_id FROM departments) THEN 'unknown_department'
               WHEN year(l.acted_at) NOT BETWEEN 2020 AND 2030 THEN 'outside_calendar'
           END AS reason
    FROM logged l LEFT JOIN staff_users u ON u.user_id = l.user_id
    UNION
    SELECT 'view_log', view_id, viewed_at, article_id, user_id,
           CASE
               WHEN article_id NOT IN (SELECT article_id FROM articles) THEN 'unknown_article'
               WHEN year(viewed_at) NOT BETWEEN 2020 AND 2030 THEN 'outside_calendar'
           END
    FROM view_log
)
WHERE reason IS NOT NULL
