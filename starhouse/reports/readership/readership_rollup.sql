SELECT period_kind, period_id::INT AS period_id, count(*) AS total_views, count(DISTINCT article_id) AS article_count,
       count(DISTINCT user_id) AS signed_in_readers, count(*) FILTER (user_id IS NULL) / count(*) AS anonymous_share,
       (sum(duration_sec) // nullif(count(duration_sec), 0))::BIGINT AS avg_duration_sec
FROM (
    SELECT 'week' AS period_kind, yearweek(viewed_at) AS period_id, * FROM reads
    UNION ALL SELECT 'month', month_id, * FROM reads
    UNION ALL SELECT 'quarter', year(viewed_at) * 10 + quarter(viewed_at), * FROM reads
    UNION ALL SELECT 'year', year(viewed_at), * FROM reads
    UNION ALL SELECT 'all', 0, * FROM reads
)
GROUP BY ALL
