SELECT article_id, replace(content_text, ' ', '') AS unspaced_text FROM articles
