SELECT article_id::VARCHAR AS article_id, security_level::INT AS security_level, created_at::DATE AS created_at,
       (published_at IS NOT NULL)::INT AS is_published
FROM articles
