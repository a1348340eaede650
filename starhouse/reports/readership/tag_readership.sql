WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS tags
    FROM (SELECT article_id, tag_id FROM articles UNION SELECT article_id, tag_id FROM article_tags)
    WHERE tag_id IN (SELECT tag_id FROM topic_tags) AND article_id IN (SELECT article_id FROM articles)
)
SELECT tag_id, tag_name, count(article_id) AS article_count, coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(views / tags), 0) AS weighted_views
FROM topic_tags
LEFT JOIN tagged USING (tag_id)
LEFT JOIN (SELECT article_id, count(*) AS views FROM reads GROUP BY article_id) USING (article_id)
GROUP BY ALL
