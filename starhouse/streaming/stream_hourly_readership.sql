SELECT date_trunc('hour', viewed_at) AS hour_start, category_id, count(*) AS total_views,
       count(*) FILTER (user_id IS NULL) AS anonymous_views,
       (sum(duration_sec) // nullif(count(duration_sec), 0))::BIGINT AS avg_duration_sec
FROM reads
GROUP BY ALL
