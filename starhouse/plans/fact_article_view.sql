SELECT f.view_id, coalesce(user_sk, -1) AS user_sk, article_sk, coalesce(department_sk, -1) AS department_sk,
       f.* EXCLUDE (view_id)
FROM read_fact f
JOIN (SELECT article_id, row_number() OVER (ORDER BY article_id) AS article_sk FROM articles) USING (article_id)
LEFT JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_sk FROM cleared_staff) USING (user_id)
LEFT JOIN (SELECT department_id, row_number() OVER (ORDER BY department_id) AS department_sk FROM departments)
    USING (department_id)
