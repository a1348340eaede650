SELECT article_id, length(rtrim(title, ' '))::INT AS title_length, length(rtrim(content_text, ' '))::INT AS text_length
FROM articles
