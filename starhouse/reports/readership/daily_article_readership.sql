SELECT article_id, date_id, count(*) AS total_views, count(*) FILTER (user_id IS NULL) AS anonymous_views,
       count(DISTINCT user_id) AS signed_in_readers, count(duration_sec) AS timed_views,
       sum(duration_sec)::BIGINT AS total_duration,
       (sum(count(*)) OVER (PARTITION BY article_id ORDER BY date_id))::BIGINT AS views_to_date
FROM reads
GROUP BY article_id, date_id
