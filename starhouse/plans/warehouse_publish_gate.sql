SELECT *, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'action_width' AS rule_name, count(*) AS violations FROM logged_actions WHERE length(rtrim(action, ' ')) > 20
    UNION ALL SELECT 'department_width', count(*) FROM departments WHERE length(rtrim(department_name, ' ')) > 30
    UNION ALL SELECT 'user_level', count(*) FROM cleared_staff WHERE security_level NOT BETWEEN 0 AND 255
    UNION ALL
    SELECT 'audit_date', count(*) FROM logged
    WHERE year(acted_at) NOT BETWEEN 2020 AND 2030 AND article_id IN (SELECT article_id FROM articles)
      AND user_id IN (SELECT user_id FROM cleared_staff JOIN departments USING (department_id))
    UNION ALL
    SELECT 'view_date', count(DISTINCT view_id) FROM view_log
    WHERE year(viewed_at) NOT BETWEEN 2020 AND 2030 AND article_id IN (SELECT article_id FROM articles)
)
