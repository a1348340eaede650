SELECT DISTINCT view_id, user_id IS NULL AS is_anonymous FROM view_log
