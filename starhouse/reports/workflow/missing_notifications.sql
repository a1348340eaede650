SELECT l.log_id, l.article_id, l.action_key, l.acted_at, min(n.created_at) AS notified_at
FROM logged l
LEFT JOIN notifications n
    ON n.article_id = l.article_id AND lower(rtrim(n.notice_type, ' ')) = l.action_key AND n.created_at >= l.acted_at
WHERE l.action_key IN ('submit', 'approve', 'reject', 'requestchange', 'publish')
GROUP BY ALL
HAVING notified_at IS NULL OR notified_at > l.acted_at + INTERVAL 300 SECOND
