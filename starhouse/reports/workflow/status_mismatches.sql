SELECT article_id, status_code, coalesce(status, 0)::SMALLINT AS implied_status, log_id AS last_log_id
FROM articles
LEFT JOIN (
    SELECT article_id, status, log_id FROM logged JOIN standard_actions USING (action_key)
    WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY acted_at DESC, log_id DESC) = 1
) USING (article_id)
WHERE status_code <> implied_status
