SELECT row_number() OVER (ORDER BY article_id) AS article_sk, article_id, title, content_text, status_code,
       security_level
FROM articles
