WITH steps AS (
    SELECT article_id, action_key, acted_at::DATE AS from_day,
           lead(acted_at::DATE, 1, DATE 'infinity') OVER (PARTITION BY article_id ORDER BY acted_at, log_id) AS until_day
    FROM logged
    WHERE action_key IN ('submit', 'approve', 'reject', 'requestchange', 'publish')
)
SELECT date_id, department_id, count(*) AS waiting_articles, max(day - from_day)::INT AS oldest_wait_days
FROM steps
JOIN articles USING (article_id)
JOIN calendar ON day >= from_day AND day < until_day
WHERE action_key = 'submit'
GROUP BY ALL
