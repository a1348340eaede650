SELECT a.article_id, a.created_at,
       min(acted_at) FILTER (action_key = 'submit') AS submitted_at,
       min(acted_at) FILTER (action_key = 'review') AS reviewed_at,
       min(acted_at) FILTER (action_key = 'approve') AS approved_at,
       min(acted_at) FILTER (action_key = 'publish') AS first_published_at,
       count(log_id) AS event_count, count(*) FILTER (action_key = 'requestchange') AS rework_count,
       count(DISTINCT l.user_id) AS actor_count,
       date_diff('second', date_trunc('second', a.created_at), date_trunc('second', first_published_at))
           AS seconds_to_publish
FROM articles a LEFT JOIN logged l ON l.article_id = a.article_id
GROUP BY a.article_id, a.created_at
