SELECT action_key, count(*) AS event_count, (sum(wait) // count(*))::BIGINT AS avg_wait_sec, max(wait) AS max_wait_sec
FROM (
    SELECT action_key,
           process_time - lag(process_time, 1, 0) OVER (PARTITION BY article_id ORDER BY process_time, log_id) AS wait
    FROM workflow_events
)
GROUP BY action_key
