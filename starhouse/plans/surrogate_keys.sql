SELECT *, row_number() OVER (ORDER BY load_no, article_id) AS article_sk
FROM (SELECT article_id, if(created_at < TIMESTAMP '2025-01-01', 1, 2) AS load_no FROM articles)
