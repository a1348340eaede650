SELECT date, count(article_id) AS article_count
FROM (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM articles
)
LEFT JOIN articles ON created_at::DATE = date
GROUP BY date
