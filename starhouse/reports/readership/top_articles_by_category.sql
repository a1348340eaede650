SELECT month_id, v.category_id,
       (row_number() OVER (PARTITION BY month_id, v.category_id ORDER BY count(*) DESC, v.article_id))::INT AS rank_no,
       v.article_id, a.title, count(*) AS total_views,
       count(*) / sum(count(*)) OVER (PARTITION BY month_id, v.category_id) AS view_share
FROM reads v JOIN articles a ON a.article_id = v.article_id
GROUP BY month_id, v.category_id, v.article_id, a.title
QUALIFY rank_no <= 5
