SELECT DISTINCT notification_id, coalesce(user_sk, -1) AS user_sk
FROM notifications
LEFT JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_sk FROM cleared_staff) USING (user_id)
