SELECT article_id, coalesce(tag_id, -1) AS tag_id FROM articles
