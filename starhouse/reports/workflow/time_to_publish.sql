SELECT department_id, year, quarter, len(leads) AS article_count, leads[(len(leads) + 1) // 2] AS median_sec,
       leads[(9 * len(leads) + 9) // 10] AS p90_sec, leads[len(leads)] AS max_sec
FROM (
    SELECT department_id, year(published_at)::INT AS year, quarter(published_at)::INT AS quarter,
           list_sort(list(date_diff('second', date_trunc('second', created_at), date_trunc('second', published_at))))
               AS leads
    FROM articles
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
