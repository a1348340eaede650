SELECT yearweek(created_at)::INT AS week_id, week(created_at)::INT AS week, count(*) AS article_count
FROM articles
GROUP BY ALL
