SELECT month_id, count(*) AS row_count, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
       count(DISTINCT article_id) AS article_count, sum(duration_sec)::BIGINT AS total_duration
FROM reads
GROUP BY month_id
