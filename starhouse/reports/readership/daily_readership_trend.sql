SELECT c.date_id, count(*) FILTER (age = 0) AS total_views, count(*) FILTER (age < 7) AS views_7d,
       count(DISTINCT user_id) FILTER (age = 0) AS readers_1d, count(DISTINCT user_id) FILTER (age < 7) AS readers_7d,
       count(DISTINCT user_id) AS readers_28d
FROM calendar c
LEFT JOIN (SELECT user_id, viewed_at::DATE AS read_on, unnest(range(28))::INT AS age FROM reads) ON read_on + age = c.day
GROUP BY c.date_id
