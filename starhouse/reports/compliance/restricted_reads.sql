SELECT article_id, required_level, count(*) AS total_views, count(*) FILTER (shortfall > 0) AS restricted_views,
       count(*) FILTER (shortfall > 0 AND user_id IS NULL) AS anonymous_views,
       count(DISTINCT user_id) FILTER (shortfall > 0) AS signed_in_readers, max(shortfall) AS max_shortfall
FROM (
    SELECT v.article_id, v.user_id, a.security_level AS required_level,
           a.security_level::INT - coalesce(u.security_level, 0) AS shortfall
    FROM reads v
    JOIN articles a ON a.article_id = v.article_id
    LEFT JOIN cleared_staff u ON u.user_id = v.user_id
)
GROUP BY ALL
HAVING restricted_views > 0
