SELECT row_number() OVER (ORDER BY category_id) AS category_sk, category_id, category_name AS category,
       1::SMALLINT AS security_level
FROM categories
