WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(viewed_at)) AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', min(viewed_at))) AS cohort_size
    FROM reads
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT strftime(cohort, '%Y%m')::INT AS cohort_month, date_diff('month', cohort, viewed_at)::INT AS months_later,
       count(DISTINCT user_id) AS active_readers, cohort_size, active_readers / cohort_size AS retention
FROM reads JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_later, cohort_size
