SELECT user_id, TIMESTAMP '2024-01-01' AS loaded_at FROM staff_users
