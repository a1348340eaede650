SELECT article_id, title, lower(rtrim(title, ' ')) AS title_key FROM articles
