SELECT user_id, role_name, security_level, department_name
FROM staff_users JOIN security_roles USING (role_id) JOIN departments USING (department_id)
