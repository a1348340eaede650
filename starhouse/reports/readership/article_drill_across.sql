SELECT article_id, title, coalesce(e.logged_events, 0) AS event_count, coalesce(e.escalated, 0) AS escalated_events,
       coalesce(v.views, 0) AS total_views, coalesce(v.anonymous, 0) AS anonymous_views, v.total_duration,
       published_at IS NOT NULL AND v.views IS NULL AS published_unread
FROM articles
LEFT JOIN (
    SELECT article_id, count(*) AS logged_events, count(*) FILTER (is_escalated) AS escalated
    FROM workflow_events GROUP BY article_id
) e USING (article_id)
LEFT JOIN (
    SELECT article_id, count(*) AS views, count(*) FILTER (user_id IS NULL) AS anonymous,
           sum(duration_sec)::BIGINT AS total_duration
    FROM reads GROUP BY article_id
) v USING (article_id)
