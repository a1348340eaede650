SELECT e.log_id, dayname(e.acted_at) AS weekday_name, e.department_name AS department, u.email, a.title, e.process_time
FROM workflow_events e
JOIN staff_users u ON u.user_id = e.user_id
JOIN articles a ON a.article_id = e.article_id
