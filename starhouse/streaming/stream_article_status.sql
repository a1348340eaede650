SELECT article_id,
       coalesce(last(status ORDER BY acted_at, log_id) FILTER (status IS NOT NULL), 0)::SMALLINT AS status_code,
       max(acted_at) FILTER (status IS NOT NULL) AS status_since,
       bool_or(action_key = 'publish') AS is_published, count(*) AS event_count, max(acted_at) AS last_acted_at
FROM logged LEFT JOIN standard_actions USING (action_key)
GROUP BY article_id
