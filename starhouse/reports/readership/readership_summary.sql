SELECT lower(rtrim(a.title, ' ')) AS title_key, max(a.title) AS title, count(*) AS total_views,
       count(*) FILTER (v.user_id IS NULL) AS anonymous_views, count(v.user_id) AS authenticated_views,
       (sum(duration_sec) // nullif(count(duration_sec), 0))::BIGINT AS avg_duration_sec
FROM reads v JOIN articles a ON a.article_id = v.article_id
GROUP BY title_key
ORDER BY total_views DESC, title_key
