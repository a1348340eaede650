SELECT article_id, created_at, created_at::DATE + 14 AS due_on FROM articles
