SELECT user_id, count(*) AS notice_count, count(wait) AS answered_count,
       (sum(wait) // nullif(count(wait), 0))::BIGINT AS avg_wait_sec, max(wait) AS max_wait_sec
FROM (
    SELECT n.user_id,
           date_diff('second', date_trunc('second', n.created_at), date_trunc('second', min(l.acted_at))) AS wait
    FROM notifications n
    LEFT JOIN (SELECT * FROM logged WHERE action_key = 'review') l
        ON l.article_id = n.article_id AND l.user_id = n.user_id AND l.acted_at >= n.created_at
    WHERE lower(rtrim(n.notice_type, ' ')) = 'submit'
    GROUP BY n.notification_id, n.user_id, n.created_at
)
GROUP BY user_id
