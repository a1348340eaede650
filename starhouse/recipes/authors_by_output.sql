SELECT user_id, count(*) AS article_count FROM articles GROUP BY user_id ORDER BY article_count DESC, user_id
