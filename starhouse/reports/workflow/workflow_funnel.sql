SELECT category_id, count(*) AS article_count,
       count(*) FILTER (steps LIKE '%submit%') AS submitted,
       count(*) FILTER (steps LIKE '%submit%review%') AS reviewed,
       count(*) FILTER (steps LIKE '%submit%review%approve%') AS approved,
       count(*) FILTER (steps LIKE '%submit%review%approve%publish%') AS published
FROM articles
LEFT JOIN (
    SELECT article_id, string_agg(action_key, ' ' ORDER BY acted_at, log_id) AS steps
    FROM logged
    WHERE action_key IN ('submit', 'review', 'approve', 'publish')
    GROUP BY article_id
) USING (article_id)
GROUP BY category_id
