SELECT month_id, article_id, count(*) AS approx_views, (sum(count(*)) OVER (PARTITION BY month_id))::BIGINT AS month_views
FROM reads
GROUP BY month_id, article_id
QUALIFY approx_views * 100 >= month_views
