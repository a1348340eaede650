WITH
good_departments AS (SELECT * FROM departments WHERE length(rtrim(department_name, ' ')) <= 50),
good_roles AS (SELECT * FROM security_roles WHERE length(rtrim(role_name, ' ')) <= 25),
good_categories AS (SELECT * FROM categories WHERE length(rtrim(category_name, ' ')) <= 25),
good_tags AS (SELECT * FROM topic_tags WHERE length(rtrim(tag_name, ' ')) <= 25),
good_users AS (
    SELECT * FROM (SELECT * FROM staff_users QUALIFY user_id = min(user_id) OVER (PARTITION BY lower(rtrim(email, ' '))))
    WHERE length(rtrim(first_name, ' ')) <= 50 AND length(rtrim(last_name, ' ')) <= 50
      AND length(rtrim(email, ' ')) <= 100
      AND department_id IN (SELECT department_id FROM good_departments)
      AND role_id IN (SELECT role_id FROM good_roles)
),
good_articles AS (
    SELECT article_id FROM articles
    WHERE length(rtrim(title, ' ')) <= 255 AND status_code BETWEEN 0 AND 4 AND security_level BETWEEN 0 AND 255
      AND category_id IN (SELECT category_id FROM good_categories)
      AND (tag_id IS NULL OR tag_id IN (SELECT tag_id FROM good_tags))
      AND department_id IN (SELECT department_id FROM good_departments)
      AND user_id IN (SELECT user_id FROM good_users)
),
counts(table_name, received, different, loaded) AS (
    SELECT 'departments', count(*), count(*), (SELECT count(*) FROM good_departments) FROM departments
    UNION ALL SELECT 'security_roles', count(*), count(*), (SELECT count(*) FROM good_roles) FROM security_roles
    UNION ALL SELECT 'categories', count(*), count(*), (SELECT count(*) FROM good_categories) FROM categories
    UNION ALL SELECT 'topic_tags', count(*), count(*), (SELECT count(*) FROM good_tags) FROM topic_tags
    UNION ALL SELECT 'staff_users', count(*), count(*), (SELECT count(*) FROM good_users) FROM staff_users
    UNION ALL SELECT 'articles', count(*), count(*), (SELECT count(*) FROM good_articles) FROM articles
    UNION ALL
    SELECT 'article_tags', count(*), count(DISTINCT (article_id, tag_id)), count(DISTINCT (article_id, tag_id)) FILTER (
        article_id IN (FROM good_articles) AND tag_id IN (SELECT tag_id FROM good_tags))
    FROM article_tags
    UNION ALL
    SELECT 'audit_log', count(*), count(DISTINCT log_id), count(DISTINCT log_id) FILTER (
        article_id IN (FROM good_articles) AND user_id IN (SELECT user_id FROM good_users)
        AND length(rtrim(action_name, ' ')) <= 50)
    FROM audit_log
    UNION ALL
    SELECT 'view_log', count(*), count(DISTINCT view_id), count(DISTINCT view_id) FILTER (
        article_id IN (FROM good_articles) AND (user_id IS NULL OR user_id IN (SELECT user_id FROM good_users)))
    FROM view_log
    UNION ALL
    SELECT 'notifications', count(*), count(DISTINCT notification_id), count(DISTINCT notification_id) FILTER (
        article_id IN (FROM good_articles) AND user_id IN (SELECT user_id FROM good_users)
        AND length(rtrim(notice_type, ' ')) <= 50)
    FROM notifications
)
SELECT table_name, received AS received_rows, received - different AS repeated_rows,
       different - loaded AS rejected_rows, loaded AS loaded_rows
FROM counts
