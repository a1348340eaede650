SELECT article_id, created_at, monthname(created_at) AS month_name, dayname(created_at) AS weekday_name FROM articles
