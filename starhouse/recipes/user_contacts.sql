SELECT user_id AS contact_id, email AS address, 'staff' AS origin, NULL::TIMESTAMP AS unsubscribed_at FROM staff_users
