SELECT l.log_id, l.article_id, l.acted_at, count(v.view_id) AS total_views,
       count(v.view_id) FILTER (v.user_id IS NULL) AS anonymous_views, min(v.viewed_at) AS first_viewed_at
FROM logged l
LEFT JOIN (SELECT DISTINCT * FROM view_log) v
    ON v.article_id = l.article_id AND v.viewed_at >= l.acted_at AND v.viewed_at < l.acted_at + INTERVAL 24 HOUR
WHERE l.action_key = 'publish'
GROUP BY ALL
