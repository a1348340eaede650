SELECT v.view_id, coalesce(p.user_id, -1) AS user_id, v.article_id, coalesce(d.department_id, -1) AS department_id,
       v.date_id, v.duration_sec AS view_duration, v.user_id IS NULL AS is_anonymous,
       coalesce(p.security_level, 0)::SMALLINT AS security_level
FROM reads v
LEFT JOIN user_periods p ON p.user_id = v.user_id AND v.viewed_at >= p.holds_from AND v.viewed_at < p.holds_until
LEFT JOIN departments d ON d.department_id = p.department_id
