SELECT a.article_id, a.published_at, count(*) AS early_views, min(v.viewed_at) AS first_viewed_at,
       count(*) FILTER (v.user_id IS NULL) AS anonymous_views,
       count(*) FILTER (v.user_id <> a.user_id AND NOT EXISTS (
           SELECT 1 FROM audit_log l WHERE l.article_id = v.article_id AND l.user_id = v.user_id
       )) AS outsider_views
FROM reads v JOIN articles a ON a.article_id = v.article_id
WHERE a.published_at IS NULL OR a.published_at > v.viewed_at
GROUP BY a.article_id, a.published_at
