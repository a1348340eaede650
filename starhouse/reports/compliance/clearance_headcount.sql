SELECT month_id, department_id, security_level, count(*) AS user_count
FROM (
    SELECT strftime(month, '%Y%m')::INT AS month_id, department_id, security_level
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS months(month)
    JOIN user_history ON valid_from < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, user_id ORDER BY valid_from DESC) = 1
)
GROUP BY ALL
