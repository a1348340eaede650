SELECT year(viewed_at)::INT AS year, month(viewed_at)::INT AS month, monthname(viewed_at) AS month_name,
       count(*) AS total_views, sum(duration_sec)::BIGINT AS total_duration
FROM reads
WHERE date_id BETWEEN 20240215 AND 20250814
GROUP BY ALL
