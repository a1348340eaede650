WITH
runs(run_no, exported_before) AS (VALUES (1, DATE '2024-04-01'), (2, DATE '2025-01-01'), (3, DATE 'infinity')),
records AS (
    SELECT user_id, department_id, security_level, NULL AS changed_at, NULL AS change_id, DATE '-infinity' AS export_date
    FROM cleared_staff
    UNION ALL
    SELECT user_id, department_id, security_level, changed_at, change_id, export_date
    FROM user_changes JOIN security_roles USING (role_id)
),
current_records AS (
    SELECT * FROM runs JOIN records ON export_date < exported_before
    QUALIFY row_number() OVER (PARTITION BY run_no, user_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT l.log_id, u.run_no, l.user_id, l.article_id, u.department_id, u.security_level AS actor_level,
       u.security_level < a.security_level AS is_escalated
FROM logged l
JOIN articles a ON a.article_id = l.article_id
JOIN current_records u ON u.user_id = l.user_id AND l.export_date < u.exported_before
JOIN departments d ON d.department_id = u.department_id
WHERE year(l.acted_at) BETWEEN 2020 AND 2030
QUALIFY u.run_no = min(u.run_no) OVER (PARTITION BY l.log_id)
