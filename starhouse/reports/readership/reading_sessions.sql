WITH
paused AS (
    SELECT *, epoch_us(viewed_at) - epoch_us(lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at)) AS pause
    FROM reads
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session_no
    FROM paused
)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS total_views,
       count(DISTINCT article_id) AS article_count, sum(duration_sec)::BIGINT AS total_duration
FROM numbered
GROUP BY user_id, session_no
