SELECT 'audit_log' AS source_table, article_id, user_id, action_name AS activity, acted_at AS happened_at FROM audit_log
UNION ALL
SELECT 'notifications', article_id, user_id, notice_type, created_at FROM notifications
