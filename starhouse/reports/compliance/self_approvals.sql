SELECT * FROM (
    SELECT l.log_id, l.article_id, l.user_id, l.acted_at,
           EXISTS (SELECT 1 FROM articles a WHERE a.article_id = l.article_id AND a.user_id = l.user_id) AS is_author,
           EXISTS (
               SELECT 1 FROM logged s
               WHERE s.action_key = 'submit' AND s.article_id = l.article_id AND s.user_id = l.user_id
                 AND (s.acted_at, s.log_id) < (l.acted_at, l.log_id)
           ) AS is_submitter
    FROM logged l
    WHERE l.action_key = 'approve'
)
WHERE is_author OR is_submitter
