SELECT DISTINCT notification_id, action_key, security_level
FROM notifications JOIN logged_actions ON action_key = lower(rtrim(notice_type, ' '))
