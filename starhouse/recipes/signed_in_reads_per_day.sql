SELECT date_id, count(user_id) AS authenticated_views FROM reads GROUP BY date_id
