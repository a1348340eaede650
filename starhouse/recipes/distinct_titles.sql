SELECT lower(rtrim(title, ' ')) AS title_key, title
FROM articles
GROUP BY title
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY count(*) DESC, title DESC) = 1
