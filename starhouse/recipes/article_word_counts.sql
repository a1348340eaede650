SELECT article_id, len(string_split(rtrim(content_text, ' '), ' '))::INT AS word_count FROM articles
