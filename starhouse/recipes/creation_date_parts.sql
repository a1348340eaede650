SELECT article_id, created_at, year(created_at)::INT AS year, month(created_at)::INT AS month,
       day(created_at)::INT AS day, quarter(created_at)::INT AS quarter
FROM articles
