SELECT v.view_id, v.user_id, v.date_id, p.security_level, coalesce(d.department_id, -1) AS department_id
FROM reads v
JOIN user_periods p ON p.user_id = v.user_id AND v.viewed_at >= p.holds_from AND v.viewed_at < p.holds_until
LEFT JOIN departments d ON d.department_id = p.department_id
WHERE v.user_id NOT IN (SELECT user_id FROM cleared_staff)
