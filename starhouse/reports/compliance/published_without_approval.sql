SELECT p.log_id, p.article_id, p.user_id, p.acted_at,
       last(s.action_key ORDER BY s.acted_at, s.log_id) AS last_step, max(s.acted_at) AS last_step_at
FROM logged p
LEFT JOIN (SELECT * FROM logged WHERE action_key IN ('submit', 'approve', 'reject', 'requestchange')) s
    ON s.article_id = p.article_id AND (s.acted_at, s.log_id) < (p.acted_at, p.log_id)
WHERE p.action_key = 'publish'
GROUP BY ALL
HAVING last_step IS DISTINCT FROM 'approve'
