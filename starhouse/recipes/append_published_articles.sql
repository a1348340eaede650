SELECT article_id, title, published_at FROM articles WHERE published_at IS NOT NULL
