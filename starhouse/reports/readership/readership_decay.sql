SELECT category_id, age_days, count(*) AS total_views, count(DISTINCT article_id) AS article_count,
       sum(count(*)) OVER (PARTITION BY category_id ORDER BY age_days) / sum(count(*)) OVER (PARTITION BY category_id)
           AS cumulative_share
FROM (
    SELECT v.category_id, v.article_id, ((epoch_us(viewed_at) - epoch_us(published_at)) // 86400000000)::INT AS age_days
    FROM reads v JOIN articles a ON a.article_id = v.article_id
    WHERE published_at <= viewed_at
)
GROUP BY category_id, age_days
