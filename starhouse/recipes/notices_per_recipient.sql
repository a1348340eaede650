SELECT coalesce(u.user_id, -1) AS user_id, coalesce(u.first_name, 'Anonymous') AS first_name,
       coalesce(u.last_name, 'Viewer') AS last_name,
       if(u.user_id IS NULL, TIMESTAMP '2000-01-01', TIMESTAMP '2024-01-01') AS valid_from,
       count(DISTINCT notification_id) AS notice_count
FROM notifications n LEFT JOIN cleared_staff u ON u.user_id = n.user_id
GROUP BY u.user_id, u.first_name, u.last_name
