SELECT from_action, to_action, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS from_share,
       (sum(gap) // count(*))::BIGINT AS avg_gap_sec
FROM (
    SELECT action_key AS from_action, lead(action_key) OVER steps AS to_action,
           date_diff('second', date_trunc('second', acted_at), date_trunc('second', lead(acted_at) OVER steps)) AS gap
    FROM logged
    WINDOW steps AS (PARTITION BY article_id ORDER BY acted_at, log_id)
)
WHERE to_action IS NOT NULL
GROUP BY from_action, to_action
