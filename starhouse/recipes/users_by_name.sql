SELECT user_id, last_name, first_name FROM staff_users
