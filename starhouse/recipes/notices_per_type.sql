SELECT user_id, lower(rtrim(notice_type, ' ')) AS notice_key, count(DISTINCT notification_id) AS notice_count
FROM notifications
GROUP BY ALL
