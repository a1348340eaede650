SELECT user_id, email, lower(rtrim(email, ' ')) AS email_key, count(*) OVER (PARTITION BY email_key) AS sharing_users
FROM staff_users
QUALIFY sharing_users > 1
