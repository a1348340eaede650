SELECT DISTINCT * FROM notifications
