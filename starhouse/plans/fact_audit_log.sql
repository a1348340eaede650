SELECT e.log_id, u.user_sk, a.article_sk, x.action_sk, c.category_sk, t.tag_sk, d.department_sk,
       e.user_id, e.article_id, e.action_key, c.category_id, t.tag_id, e.department_id,
       e.date_id, e.process_time, e.is_escalated, a.article_word_count
FROM workflow_events e
JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_sk FROM cleared_staff) u USING (user_id)
JOIN (
    SELECT article_id, category_id, tag_id, row_number() OVER (ORDER BY article_id) AS article_sk,
           len(string_split(rtrim(content_text, ' '), ' '))::INT AS article_word_count
    FROM articles
) a USING (article_id)
JOIN (SELECT action_key, row_number() OVER (ORDER BY action_key) AS action_sk FROM logged_actions) x USING (action_key)
JOIN (SELECT department_id, row_number() OVER (ORDER BY department_id) AS department_sk FROM departments) d
    USING (department_id)
LEFT JOIN (SELECT category_id, row_number() OVER (ORDER BY category_id) AS category_sk FROM categories) c
    ON c.category_id = a.category_id
LEFT JOIN (SELECT tag_id, row_number() OVER (ORDER BY tag_id) AS tag_sk FROM topic_tags) t ON t.tag_id = a.tag_id
